"""Quality measures against a direct count, and limits that follow the group."""

import re
from collections import Counter

from premia.llm import quality

# Texts made up for the test: symbols, repeated lines and runs, white space of all kinds.
TEXTS = ["", " \n\t", "a b c a b c", "a b c\n\na b c\na b c\r", "x" * 30 + " # $ é é",
         "a a a a", "one two three", "w " * 400, "p q\x0br\x0cs p q r", "<b> | </b>\n<b> | </b>"]


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_direct_count():
    for text in TEXTS:
        assert quality.measure(text.encode()) == direct(text), text


def test_limits_follow_the_group(spark, make_documents):
    words = " ".join(f"w{i}" for i in range(100))
    marked = " ".join(f"w{i} $" for i in range(100))
    rows = [(i, words, "en", "prose") for i in range(150)] + [(900, marked, "en", "prose")]
    rows += [(1000 + i, marked, "en", "prices") for i in range(150)]
    rows += [(2000, words, None, None), (2001, None, None, None), (2002, "short", "en", "prose")]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark, make_documents(rows)).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i in range(150)) and not kept[900]
    assert all(kept[1000 + i] for i in range(150))
    assert kept[2000] and not kept[2001] and not kept[2002]


def test_no_documents(spark, make_documents):
    assert quality.quality_verdicts(spark, make_documents([])).count() == 0
