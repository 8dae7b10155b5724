"""Indicator views: per-insurer indicators, screens, rankings, peer statistics and market structure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.indicators import INDICATORS
from premia.functions.labels import trim_label
from premia.operators.ranking import SALT_BUCKETS, number_rows, top_k
from premia.operators.series import END_YEAR, SERIES_KEYS, START_YEAR
from premia.plans import inputs
from premia.plans.panels import combined_panel, statement_series_of

# Rank error of the approximate quantiles, as a fraction of the group size.
APPROX_RELATIVE_ERROR = 0.001
# Relative difference up to which two values of an indicator count as the same.
REVISION_TOLERANCE = 1e-9


def financial_indicators(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                         end_year: int = END_YEAR) -> DataFrame:
    """The 13 indicators per insurer series and month."""
    return combined_panel(spark, source_dir, start_year, end_year).select(
        *SERIES_KEYS, "Periode", *INDICATORS)


def year_end_indicators(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                        end_year: int = END_YEAR, received_before: str | None = None) -> DataFrame:
    """The 13 indicators of every insurer at each year end (December rows)."""
    panel = combined_panel(spark, source_dir, start_year, end_year, received_before=received_before)
    return (panel.where(F.month("Periode") == 12)
            .select(*SERIES_KEYS, F.col("year").cast("int").alias("year"), *INDICATORS))


def indicator_revisions(spark: SparkSession, source_dir: str,
                        as_of: str = "2022-07-01 00:00:00") -> DataFrame:
    """Year-end indicators that were other, or missing, on the day ``as_of`` (UTC) than today.

    Shows what late and repeated submissions changed, for the years that had ended by then."""
    keys = [*SERIES_KEYS, "year"]
    ended = F.col("year") < datetime.fromisoformat(as_of).year
    old = year_end_indicators(spark, source_dir, received_before=as_of).where(ended)
    new = year_end_indicators(spark, source_dir).where(ended)
    both = (old.select(*keys, F.struct(*INDICATORS).alias("old"))
            .join(new.select(*keys, F.struct(*INDICATORS).alias("new")), keys, "full"))
    pairs = F.array(*[F.struct(F.lit(name).alias("indicator"), F.col(f"old.{name}").alias("old_value"),
                               F.col(f"new.{name}").alias("new_value")) for name in INDICATORS])
    old_value, new_value = F.col("old_value"), F.col("new_value")
    differs = (F.abs(old_value - new_value)
               > REVISION_TOLERANCE * F.greatest(F.abs(old_value), F.abs(new_value)))
    return (both.select(*keys, F.inline(pairs))
            .where((old_value.isNull() != new_value.isNull()) | differs))


def underwriting_loss_insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurers whose combined rate (claims plus costs over net premium) exceeded one at a year end."""
    return (year_end_indicators(spark, source_dir).where(F.col("combined_rate") > 1)
            .select(*SERIES_KEYS, "year", "loss_rate", "expense_rate", "combined_rate"))


def liquidity_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year ends where liquid assets miss payables or cash and investments miss reserves."""
    liquid_short = F.coalesce(F.col("liquid_cover") < 1, F.lit(False))
    adequacy_short = F.coalesce(F.col("investment_adequacy") < 1, F.lit(False))
    return (year_end_indicators(spark, source_dir)
            .select(*SERIES_KEYS, "year", "liquid_cover", "investment_adequacy",
                    liquid_short.alias("liquid_short"), adequacy_short.alias("adequacy_short"))
            .where(F.col("liquid_short") | F.col("adequacy_short")))


def top_roa_insurers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k insurers with the highest return on assets per sector and year end, with names."""
    ranked = top_k(year_end_indicators(spark, source_dir).where(F.col("roa").isNotNull())
                   .select(*SERIES_KEYS, "year", "roa"),
                   ["sector", "year"], [F.col("roa").desc(), F.col("entity_id").asc()], k,
                   salt_on=["entity_id"])
    names = inputs.insurers(spark, source_dir).select(
        "entity_id", trim_label(F.col("entity_name")).alias("entity_name"))
    return (ranked.join(names, "entity_id", "left")
            .select("sector", "year", "rank", "entity_id", "entity_name",
                    F.col("roa").alias("ROA")))


def premium_growth_leaders(spark: SparkSession, source_dir: str, k: int = 10,
                           start_year: int = 2019, end_year: int = END_YEAR) -> DataFrame:
    """The k insurers with the fastest year-on-year premium growth per sector and year end."""
    panel = combined_panel(spark, source_dir)
    december = panel.where((F.month("Periode") == 12) & F.col("year").between(start_year, end_year)
                           & F.col("growth_premium_income").isNotNull())
    ranked = top_k(december.select(*SERIES_KEYS, F.col("year").cast("int").alias("year"),
                                   "premium_income", "growth_premium_income"),
                   ["sector", "year"],
                   [F.col("growth_premium_income").desc(), F.col("entity_id").asc()], k,
                   salt_on=["entity_id"])
    return ranked.select("sector", "year", "rank", "entity_id", "premium_income",
                         "growth_premium_income")


def indicators_long(wide: DataFrame, ids: list[str]) -> DataFrame:
    """One row per id and indicator with a non-NULL value."""
    return (wide.unpivot(ids, INDICATORS, "indicator", "value")
            .where(F.col("value").isNotNull()))


def ranked_among_peers(spark: SparkSession, long: DataFrame, group: list[str]) -> DataFrame:
    """``long`` with each value's ``position`` from 1 among its peers and their number ``n``.

    Positions come from one range sort of all values, so a group of any size is
    spread over many tasks."""
    numbered = number_rows(spark, long, group, ["value", "entity_id"], out="position")
    return numbered.join(numbered.groupBy(*group).agg(F.max("position").alias("n")), group)


def percentile_ranks(ranked: DataFrame, group: list[str]) -> DataFrame:
    """Adds ``pct``, from 0 for the lowest value to 1; equal values share the lowest rank."""
    lowest = ranked.groupBy(*group, "value").agg(F.min("position").alias("lowest"))
    return ranked.join(lowest, [*group, "value"]).withColumn(
        "pct", F.when(F.col("n") > 1, (F.col("lowest") - 1) / (F.col("n") - 1)).otherwise(0.0))


def quartiles(ranked: DataFrame, group: list[str]) -> DataFrame:
    """Count, extremes, quartiles and median per group.

    A quantile q lies at position 1 + q(n - 1); between two positions it is
    interpolated.  So it is a weighted sum of at most two values."""
    def quantile(q: float) -> Column:
        distance = F.abs(F.col("position") - (1 + q * (F.col("n") - 1)))
        return F.sum(F.when(distance < 1, (1 - distance) * F.col("value")))

    return ranked.groupBy(*group).agg(
        F.max("n").alias("n"), F.min("value").alias("min"), quantile(0.25).alias("p25"),
        quantile(0.5).alias("median"), quantile(0.75).alias("p75"), F.max("value").alias("max"))


def indicator_percentile_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each insurer's percentile rank per indicator among its sector peers, per month."""
    group = ["sector", "Periode", "indicator"]
    long = indicators_long(financial_indicators(spark, source_dir), [*SERIES_KEYS, "Periode"])
    return percentile_ranks(ranked_among_peers(spark, long, group), group).select(
        *SERIES_KEYS, "Periode", "indicator", "value", "pct")


def sector_indicator_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count, extremes, quartiles and median of each indicator per sector and year end."""
    group = ["sector", "year", "indicator"]
    long = indicators_long(year_end_indicators(spark, source_dir), [*SERIES_KEYS, "year"])
    return quartiles(ranked_among_peers(spark, long, group), group)


def approx_indicator_quantiles(spark: SparkSession, source_dir: str,
                               relative_error: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """Approximate quartiles and median of each indicator per sector and month.

    Each quantile is a value of the group whose rank is within
    ``relative_error * n`` of the exact rank (a mergeable sketch, so the
    aggregation is partial before the shuffle)."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    long = indicators_long(financial_indicators(spark, source_dir), [*SERIES_KEYS, "Periode"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("sector", "Periode", "indicator")
            .agg(F.count("value").alias("n"), q.alias("_q"))
            .select("sector", "Periode", "indicator", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75")))


def peer_indicator_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each insurer's year-end indicators sit from its sector's median."""
    group = ["sector", "year", "indicator"]
    long = indicators_long(year_end_indicators(spark, source_dir), [*SERIES_KEYS, "year"])
    ranked = ranked_among_peers(spark, long, group)
    medians = quartiles(ranked, group).select(*group, "median")
    return ranked.join(medians, group).select(
        *SERIES_KEYS, "year", "indicator", "value", "median",
        (F.col("value") - F.col("median")).alias("gap"))


def market_share(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                 end_year: int = END_YEAR) -> DataFrame:
    """Each insurer's share of its sector's full-year (December) premium income per year.

    The totals, one row per sector and year, are partially summed before the
    shuffle and joined back."""
    premium = (statement_series_of(spark, source_dir, start_year, end_year, accounts=["Premium Income"])
               .where(F.month("Periode") == 12)
               .select(*SERIES_KEYS, F.year("Periode").cast("int").alias("year"),
                       F.col("value").alias("premium")))
    totals = premium.groupBy("sector", "year").agg(F.sum("premium").alias("total"))
    return premium.join(totals, ["sector", "year"]).select(
        *SERIES_KEYS, "year", "premium",
        F.try_divide(F.col("premium"), F.col("total")).alias("share"))


def concentration(shares: DataFrame) -> DataFrame:
    """Insurers, Herfindahl index and the sum of the five largest shares per sector and year.

    Each of a market's salted parts gives its own sums and its five largest shares."""
    parts = shares.where(F.col("share").isNotNull()).withColumn(
        "part", F.pmod(F.xxhash64("entity_id"), F.lit(SALT_BUCKETS)))
    by_size = Window.partitionBy("sector", "year", "part").orderBy(F.col("share").desc())
    per_part = (parts.withColumn("place", F.row_number().over(by_size))
                .groupBy("sector", "year", "part")
                .agg(F.count("share").alias("insurers"),
                     F.sum(F.col("share") * F.col("share")).alias("hhi"),
                     F.collect_list(F.when(F.col("place") <= 5, F.col("share"))).alias("largest")))
    largest = F.slice(F.sort_array(F.flatten(F.collect_list("largest")), asc=False), 1, 5)
    return (per_part.groupBy("sector", "year")
            .agg(F.sum("insurers").alias("insurers"), F.sum("hhi").alias("hhi"),
                 largest.alias("largest"))
            .select("sector", "year", "insurers", "hhi",
                    F.aggregate("largest", F.lit(0.0), lambda total, share: total + share)
                    .alias("five_largest_share")))


def market_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration of each sector's premium market per year: insurers, Herfindahl
    index and the share of the five largest."""
    return concentration(market_share(spark, source_dir))
