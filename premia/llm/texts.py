"""Reading whole texts inside Arrow-batched Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The texts of a batch, one at a time, as UTF-8 bytes; a null is empty."""
    wide = pa.types.is_large_string(column.type)
    for value in column.cast(pa.large_binary() if wide else pa.binary()):
        yield value.as_py() or b""
