"""Per-trade flags, code translations and the venue lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import codes, rules
from tickbars.schema import EXCHANGE_TEXT_FIELDS

TRADE_KEY = ["ticker", "time_ns", "sequence_number"]


def trade_flags(valid: DataFrame) -> DataFrame:
    """The two stored eligibility flags of each trade."""
    return valid.select(
        *TRADE_KEY,
        F.coalesce(rules.update_intraday(), F.lit(False)).alias("update_intraday"),
        F.coalesce(rules.update_day(), F.lit(False)).alias("update_day"),
    )


def consolidated_flags(valid: DataFrame) -> DataFrame:
    """The consolidated-tape eligibility flags of each trade, chosen per tape plan."""
    return valid.select(
        *TRADE_KEY,
        "tape",
        F.coalesce(rules.price_eligible(), F.lit(False)).alias("price_eligible"),
        F.coalesce(rules.update_high_low(), F.lit(False)).alias("update_high_low"),
        F.coalesce(rules.update_last(), F.lit(False)).alias("update_last"),
        F.coalesce(rules.update_volume(), F.lit(False)).alias("update_volume"),
    )


# Every flag, computed by SQL calls to the registered rule functions.
RULE_FLAGS_SQL = """
SELECT ticker, time_ns, sequence_number,
       updateIntraday(price, size, conditions, correction) AS update_intraday,
       updateDay(price, size, conditions, correction) AS update_day,
       neverAgg(conditions) AS price_eligible,
       updateHighLow(conditions, tape) AS update_high_low,
       updateLast(conditions, tape) AS update_last,
       updateVolume(conditions) AS update_volume
FROM {view}
"""


def flags_by_sql(spark: SparkSession, valid: DataFrame, view: str = "valid_trades") -> DataFrame:
    """Register the rule functions and compute every flag with SQL over a view of `valid`."""
    rules.register_rule_functions(spark)
    valid.createOrReplaceTempView(view)
    return spark.sql(RULE_FLAGS_SQL.format(view=view))


def decode_venues(valid: DataFrame) -> DataFrame:
    """Venue names of each trade's exchange and reporting facility."""
    return valid.select(
        *TRADE_KEY,
        "exchange",
        codes.venue_label("exchange").alias("exchange_label"),
        "trf",
        codes.venue_label("trf").alias("trf_label"),
    )


def decode_tape(valid: DataFrame) -> DataFrame:
    """Tape label of each trade."""
    return valid.select(*TRADE_KEY, "tape", codes.tape_label("tape").alias("tape_label"))


def decode_conditions(valid: DataFrame) -> DataFrame:
    """Label of each sale condition, same order, null for unlabelled codes."""
    return valid.select(*TRADE_KEY, "conditions", codes.condition_labels("conditions").alias("condition_labels"))


def lookup_exchange(valid: DataFrame, venues: DataFrame) -> DataFrame:
    """Attach venue attributes by `exchange`; empty text when the venue is unknown.

    `exchange` is a tinyint, so only venue ids from -128 to 127 can match;
    keeping just those bounds the lookup side to 256 rows (ids are unique),
    which makes broadcasting it safe at any data size.
    """
    side = venues.where(F.col("id").between(-128, 127)).select(
        F.col("id").cast("tinyint").alias("_venue_id"),
        *[F.col(c).alias(f"venue_{c}") for c in EXCHANGE_TEXT_FIELDS],
    )
    joined = valid.join(F.broadcast(side), F.col("exchange") == F.col("_venue_id"), "left")
    return joined.select(
        *TRADE_KEY,
        "exchange",
        *[F.coalesce(F.col(f"venue_{c}"), F.lit("")).alias(f"venue_{c}") for c in EXCHANGE_TEXT_FIELDS],
    )
