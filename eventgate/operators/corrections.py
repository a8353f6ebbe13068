"""Repairs of the lake detail table: cleaning rows that landed before any validation, and landing late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate import schemas
from eventgate.functions import strict_instant
from eventgate.functions.frames import broadcast_if_small, compute_once
from eventgate.operators.quality import DEFAULT_CONFIG, QualityConfig, first_failure
from eventgate.session import materialize

FIELDS = schemas.EVENT_FIELDS


def sort_out_detail(detail: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row of the detail table with ``reason_code``: null for the one row that stays of each event id.

    A row is valid when its fields pass the rules for events, but for the check against the arrival time, which the lake
    does not keep.  Of several valid rows of an id the one with the earliest event instant stays, then the one with the
    smallest texts in field order; all others are duplicates.  Of exact copies one stays.

    Rows are numbered and stored first.  The survivors are the least row of each id, which partial aggregation finds
    however often an id occurs, and they meet the rows again by number, so no task holds all rows of a busy id.
    """
    instant = F.col("__instant")
    timed = compute_once(detail.select(*FIELDS), {"__instant": strict_instant(F.col("event_time"))})
    numbered = materialize(compute_once(timed, {"reason_code": first_failure(instant, config)})
                           .withColumn("__row", F.monotonically_increasing_id()), "numbered-detail")
    others = [field for field in FIELDS if field != "event_id"]
    survivors = numbered.where("reason_code is null").groupBy("event_id") \
        .agg(F.min(F.struct("__instant", *others, "__row"))["__row"].alias("__row")) \
        .select("__row", F.lit(True).alias("__stays"))
    reason = F.coalesce("reason_code", F.when(F.col("__stays").isNull(), F.lit(schemas.DUPLICATE_EVENT)))
    return numbered.join(survivors, "__row", "left").select(*FIELDS, reason.alias("reason_code"))


def landing_outcomes(late: DataFrame, landed: DataFrame, first_outcome: str = "landed") -> DataFrame:
    """Records that missed the lake table, with ``outcome``: 'already_landed' when ``landed`` has their event id,
    ``first_outcome`` for the first other record of an id in order of arrival, and 'repeated' for its later ones.  Only the
    first ones are to be appended.

    The first record of an id comes from a partial aggregation, and one row per id meets the lake.
    """
    arrival = F.struct("observed_at", "partition", "offset")
    firsts = late.groupBy("event_id").agg(F.min(arrival).alias("__first"))
    known = landed.select("event_id").join(broadcast_if_small(firsts.select("event_id")), "event_id", "left_semi") \
        .distinct().withColumn("__known", F.lit(True))
    ids = broadcast_if_small(materialize(firsts.join(known, "event_id", "left"), "late-ids"))
    outcome = F.when(F.col("__known"), "already_landed").when(arrival == F.col("__first"), first_outcome).otherwise("repeated")
    return late.join(ids, "event_id").withColumn("outcome", outcome).drop("__first", "__known")
