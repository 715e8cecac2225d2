"""Order analytics over parsed gateway lines.

Inputs are parsed unique lines (see ``operators.lines.unique_lines``) with
``log_type``, ``message_id``, ``time_ms``, ``fields``, ``t0`` and ``t1``.
Every aggregation here is decomposable (min/max of structs, counts, sums),
so Spark combines map-side before the shuffle and a hot account or host
costs no more than its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import loglines
from tidelog.functions.envelope import trimmed
from tidelog.operators.ranking import top_k_per_group
from tidelog.operators.sizing import total_as_scalar


def _earliest(time_col: Column, *tiebreak: str) -> Column:
    """Sort key: NULL times last, then time, then the tie-breaking columns."""
    return F.struct(time_col.isNull(), time_col, *[F.col(c) for c in tiebreak])


def ack_latency(lines: DataFrame) -> DataFrame:
    """Per message id with a timed request and a timed acknowledgement: the
    earliest of each, the latency between them, and the request's host."""
    timed = lines.where(F.col("time_ms").isNotNull() & F.col("log_type").isin("recv", "send"))
    is_recv = F.col("log_type") == "recv"
    agg = timed.groupBy("message_id").agg(
        F.min(F.when(is_recv, F.struct("time_ms", F.col("source_host").isNull(), "source_host"))).alias("req"),
        F.min(F.when(~is_recv, F.col("time_ms"))).alias("ack_ms"),
    )
    out = agg.where(F.col("req").isNotNull() & F.col("ack_ms").isNotNull())
    return out.select(
        "message_id",
        F.col("req.source_host").alias("source_host"),
        F.col("req.time_ms").alias("request_ms"),
        F.col("ack_ms"),
        (F.col("ack_ms") - F.col("req.time_ms")).alias("latency_ms"),
    )


def rejection_rates(lines: DataFrame) -> DataFrame:
    """Per request host and local (UTC+8) day of the request: order
    requests, how many were acknowledged, how many acknowledgements carried
    a non-zero return code, and the rejected share of acknowledged ones.
    Requests and acknowledgements meet in one aggregation per message id;
    the earliest of each counts."""
    t = F.col("log_type")
    typed = lines.where(t.isin("recv", "send"))
    code = F.get(F.col("t0"), 0).getItem("8817")
    per = typed.groupBy("message_id").agg(
        F.min(F.when(t == "recv", F.struct(
            F.col("time_ms").isNull(), "time_ms", F.col("source_host").isNull(), "source_host",
            "file_path", "position"))).alias("req"),
        F.min(F.when(t == "send", F.struct(
            F.col("time_ms").isNull(), "time_ms", "source_host", "file_path", "position",
            code.alias("code")))).alias("ack"),
    )
    req = per.where(F.col("req").isNotNull() & F.col("req.time_ms").isNotNull())
    rejected = F.col("ack.code").isNotNull() & (trimmed(F.col("ack.code")) != F.lit("0"))
    days = req.select(
        F.col("req.source_host").alias("source_host"),
        loglines.local_day(F.col("req.time_ms")).alias("day"),
        F.col("ack").isNotNull().alias("acked"),
        rejected.alias("rejected"),
    )
    agg = days.groupBy("source_host", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("acked"), 1)).alias("acknowledged"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
    )
    return agg.withColumn(
        "reject_rate",
        F.when(F.col("acknowledged") > 0, F.col("rejected") / F.col("acknowledged")),
    )


def latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per host, with exact order counts.
    The quantile sketch's rank error is 1/accuracy of the host's orders."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = latency.where(F.col("source_host").isNotNull()).groupBy("source_host").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return agg.select(
        "source_host",
        "orders",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def order_lifecycle(lines: DataFrame, requested_qty: bool = False) -> DataFrame:
    """Each order (message id of a request) with its earliest request,
    earliest acknowledgement and the fills of its sub-order number. With
    ``requested_qty`` the request's quantity (key 38, as a decimal) is
    added.

    Requests and acknowledgements group by message id, fills by sub-order
    number; both groupings run as one aggregation over a tagged key, so
    the lines are read and shuffled once and both halves come from the
    same aggregate.
    """
    tie = ("source_host", "file_path", "position")
    t = F.col("log_type")
    fields = F.col("fields")
    is_fill = (t == "pub1") & fields.isNotNull() & fields.getItem("SUB_ORDER_SN").isNotNull()
    tag = F.when(t.isin("recv", "send"), F.lit("msg")).when(is_fill, F.lit("sub"))
    key = F.when(t.isin("recv", "send"), F.col("message_id")).otherwise(fields.getItem("SUB_ORDER_SN"))
    req = F.struct(
        _earliest(F.col("time_ms"), *tie).alias("k"),
        F.col("time_ms").alias("ms"),
        fields.getItem("8920").alias("cap_acc"),
        fields.getItem("625").alias("market"),
        loglines.decimal_text(fields.getItem("38"), 38, 3).alias("qty"),
    )
    ack = F.struct(
        _earliest(F.col("time_ms"), *tie).alias("k"),
        F.col("time_ms").alias("ms"),
        F.get(F.col("t0"), 0).getItem("8817").alias("return_code"),
        F.get(F.col("t1"), 0).getItem("9107").alias("suborderno"),
    )
    qty = loglines.decimal_text(fields.getItem("MATCHED_QTY"), 38, 3)
    tagged = lines.select(tag.alias("_tag"), key.alias("_key"), req.alias("_req"), ack.alias("_ack"),
                          qty.alias("_qty"), "log_type", "time_ms")
    both = tagged.where(F.col("_tag").isNotNull()).groupBy("_tag", "_key").agg(
        F.min(F.when(F.col("log_type") == "recv", F.col("_req"))).alias("r"),
        F.min(F.when(F.col("log_type") == "send", F.col("_ack"))).alias("a"),
        F.count(F.when(F.col("_tag") == "sub", 1)).alias("fill_count"),
        F.sum(F.when(F.col("_tag") == "sub", F.col("_qty"))).alias("filled_qty"),
        F.min(F.when(F.col("_tag") == "sub", F.col("time_ms"))).alias("first_fill_ms"),
        F.max(F.when(F.col("_tag") == "sub", F.col("time_ms"))).alias("last_fill_ms"),
    )
    # Both halves filter on aggregate results (not on the grouping key,
    # which would be pushed below the aggregation and split the plan), so
    # they share one aggregation and its shuffle.
    orders = both.where(F.col("r").isNotNull()).select(
        F.col("_key").alias("message_id"),
        F.col("r.cap_acc").alias("cap_acc"),
        F.col("r.market").alias("market"),
        F.col("r.ms").alias("request_ms"),
        F.col("a.ms").alias("ack_ms"),
        F.col("a.return_code").alias("return_code"),
        F.col("a.suborderno").alias("suborderno"),
        F.col("r.qty").alias("requested_qty"),
    )
    fills = both.where(F.col("fill_count") > 0).select(
        F.col("_key").alias("fill_sub"), "fill_count", "filled_qty", "first_fill_ms", "last_fill_ms"
    )
    # Orders without a sub-order number match no fill. Their join key is
    # their own message id, flagged so it can never equal a fill's key;
    # this spreads them over the shuffle instead of piling NULLs into one
    # reducer.
    keyed = orders.withColumn("_k_none", F.col("suborderno").isNull()).withColumn(
        "_k", F.coalesce(F.col("suborderno"), F.col("message_id"))
    )
    fills = fills.withColumn("_k_none", F.lit(False))
    joined = keyed.join(
        fills,
        (keyed["_k_none"] == fills["_k_none"]) & (keyed["_k"] == fills["fill_sub"]),
        "left",
    )
    out = joined.select(
        "message_id",
        "cap_acc",
        "market",
        "request_ms",
        "ack_ms",
        "return_code",
        "suborderno",
        F.coalesce("fill_count", F.lit(0)).cast("bigint").alias("fill_count"),
        # Fills without a readable quantity leave it open; no fills are zero.
        F.when(F.col("fill_count").isNull(), F.lit(0)).otherwise(F.col("filled_qty")).cast("decimal(38,3)").alias("filled_qty"),
        "first_fill_ms",
        "last_fill_ms",
        "requested_qty",
    )
    return out if requested_qty else out.drop("requested_qty")


def fill_status(lines: DataFrame) -> DataFrame:
    """Per order: requested and filled quantity, fill ratio, time from the
    acknowledgement to the first fill, and a status: ``rejected`` (non-zero
    return code), ``unfilled`` (no fills), ``filled`` (filled at least the
    requested quantity) or ``partial``."""
    life = order_lifecycle(lines, requested_qty=True)
    rejected = F.col("return_code").isNotNull() & (trimmed("return_code") != F.lit("0"))
    status = (
        F.when(rejected, F.lit("rejected"))
        .when(F.col("fill_count") == 0, F.lit("unfilled"))
        .when(F.col("requested_qty").isNotNull() & (F.col("filled_qty") >= F.col("requested_qty")), F.lit("filled"))
        .otherwise(F.lit("partial"))
    )
    ratio = F.when(
        F.col("requested_qty") > 0,
        F.col("filled_qty").cast("double") / F.col("requested_qty").cast("double"),
    )
    return life.select(
        "message_id",
        "cap_acc",
        "market",
        "requested_qty",
        "filled_qty",
        ratio.alias("fill_ratio"),
        (F.col("first_fill_ms") - F.col("ack_ms")).alias("ack_to_first_fill_ms"),
        status.alias("status"),
    )


def rejected_requests(lines: DataFrame) -> DataFrame:
    """Acknowledgements whose first status row carries a non-zero return
    code, with the gateway's message and the number of result rows."""
    status = F.get(F.col("t0"), 0)
    code = status.getItem("8817")
    sends = lines.where(
        (F.col("log_type") == "send") & code.isNotNull() & (trimmed(code) != F.lit("0"))
    )
    return sends.select(
        "source_host",
        "file_path",
        "position",
        "message_id",
        F.col("time_ms"),
        code.alias("return_code"),
        status.getItem("8819").alias("message"),
        F.when(F.col("t1").isNull(), F.lit(0)).otherwise(F.size("t1")).cast("int").alias("result_rows"),
    )


def _fills(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("log_type") == "pub1") & F.col("fields").isNotNull())


def fills_by_account(lines: DataFrame) -> DataFrame:
    """Fill count and decimal sums of matched quantity and amount per
    capital account."""
    f = _fills(lines).select(
        F.col("fields").getItem("CUACCT_CODE").alias("cap_acc"),
        loglines.decimal_text(F.col("fields").getItem("MATCHED_QTY"), 38, 3).alias("q"),
        loglines.decimal_text(F.col("fields").getItem("MATCHED_AMT"), 38, 2).alias("a"),
    )
    return (
        f.where(F.col("cap_acc").isNotNull())
        .groupBy("cap_acc")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("q").cast("decimal(38,3)").alias("matched_qty"),
            F.sum("a").cast("decimal(38,2)").alias("matched_amt"),
        )
    )


def fills_by_stock(lines: DataFrame) -> DataFrame:
    """Filled volume, value and volume-weighted price per market and stock."""
    f = _fills(lines).select(
        trimmed(F.col("fields").getItem("STKBD")).alias("market"),
        F.col("fields").getItem("STK_CODE").alias("stk_code"),
        loglines.decimal_text(F.col("fields").getItem("MATCHED_QTY"), 38, 3).alias("q"),
        loglines.decimal_text(F.col("fields").getItem("MATCHED_AMT"), 38, 2).alias("a"),
    )
    agg = (
        f.where(F.col("stk_code").isNotNull())
        .groupBy("market", "stk_code")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("q").cast("decimal(38,3)").alias("matched_qty"),
            F.sum("a").cast("decimal(38,2)").alias("matched_amt"),
        )
    )
    vwap = F.when(
        F.col("matched_qty").isNotNull() & (F.col("matched_qty") != 0),
        F.col("matched_amt").cast("double") / F.col("matched_qty").cast("double"),
    )
    return agg.withColumn("vwap", vwap)


def _requests(lines: DataFrame) -> DataFrame:
    return lines.where(
        (F.col("log_type") == "recv") & F.col("fields").getItem("8920").isNotNull()
    ).withColumn("cap_acc", F.col("fields").getItem("8920"))


def top_accounts_by_requests(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` capital accounts per local trading day by distinct order
    requests (message ids); ties go to the smaller account."""
    req = _requests(lines).where(F.col("time_ms").isNotNull())
    per = (
        req.select(loglines.local_day(F.col("time_ms")).alias("day"), "cap_acc", "message_id")
        .groupBy("day", "cap_acc")
        .agg(F.count_distinct("message_id").alias("requests"))
    )
    ranked = top_k_per_group(
        per, ["day"], [F.col("requests").desc(), F.col("cap_acc").asc()], k, salt_by="cap_acc"
    )
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "cap_acc", "requests")


def hot_accounts(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Accounts placing at least ``threshold`` of all order requests, with
    their counts and share. Counts are exact (decomposable partial
    aggregation), which is within any heavy-hitter error bound."""
    per = _requests(lines).groupBy("cap_acc").agg(F.count(F.lit(1)).alias("requests"))
    total = total_as_scalar(per, "requests")
    out = per.where(F.col("requests") >= F.lit(threshold) * total)
    return out.select("cap_acc", "requests", (F.col("requests") / total).alias("share"))


def distinct_accounts_per_host(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct capital accounts per host and local day (a
    HyperLogLog++ sketch per group), with exact line counts."""
    e = events.where(
        F.col("source_host").isNotNull() & F.col("time").isNotNull() & F.col("cap_acc").isNotNull()
    )
    return (
        e.select("source_host", loglines.local_day(F.col("time")).alias("day"), "cap_acc")
        .groupBy("source_host", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("cap_acc", rsd).alias("accounts"),
        )
    )


def events_by_board(events: DataFrame, boards: DataFrame) -> DataFrame:
    """Order events per exchange, board and log type.

    Events are first counted per (market code, log type) — a handful of rows
    however large the input — and only those counts meet the board list, so
    the join never sees event rows.
    """
    counted = (
        events.select(trimmed("market").alias("market"), "log_type")
        .groupBy("market", "log_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    b = boards.select("market", "exchange", "board_name")
    joined = counted.join(b, "market", "left")
    return joined.groupBy("exchange", "board_name", "log_type").agg(
        F.sum("events").cast("bigint").alias("events")
    )
