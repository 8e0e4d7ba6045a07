"""Request telemetry: counters, latency histograms and windowed rates and quantiles.

The same expressions serve batch tables and streams: every result is a
grouped aggregate of per-row conditions, so it runs as one partial + final
aggregation (on a stream, one stateful stage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.ranking import quantile_bucket

# Default latency bucket bounds of the request histogram, in seconds, then +Inf.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
LATENCY_LABELS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1.0", "2.5", "5.0", "7.5", "10.0", "+Inf"]

# Status recorded for a request that failed without a handled response.
UNHANDLED_STATUS = 500


def status(col: str = "http_status") -> Column:
    """The response status, with an unhandled failure (null) counted as 500."""
    return F.coalesce(F.col(col), F.lit(UNHANDLED_STATUS)).cast("int")


def clean_request_log(log: DataFrame) -> DataFrame:
    """One row per event_id (repeated log lines merged), unhandled failures
    marked ``failed`` and given status 500; other columns unchanged."""
    return log.dropDuplicates(["event_id"]).select(
        "event_id", "ts", "logged_ts", "pod", "client_id", "method", "endpoint",
        status().alias("http_status"), F.col("http_status").isNull().alias("failed"), "latency_s",
    )


def request_counts(events: DataFrame, by: Sequence[str] = ("method", "endpoint", "http_status")) -> DataFrame:
    return events.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"))


def _bucket_counts(latency: str = "latency_s") -> list[Column]:
    return [F.count_if(F.col(latency) <= F.lit(b)).alias(f"__le{i}") for i, b in enumerate(LATENCY_BOUNDS)]


def latency_histogram(events: DataFrame, by: Sequence[str] = ("endpoint",), latency: str = "latency_s") -> DataFrame:
    """Cumulative bucket counts per group, one row per bound (``le``), with the
    group's latency sum and count repeated on each row."""
    wide = events.groupBy(*by).agg(
        *_bucket_counts(latency), F.sum(latency).alias("latency_sum"), F.count(F.lit(1)).alias("latency_count")
    )
    cells = F.array(
        *[F.struct(F.lit(LATENCY_LABELS[i]).alias("le"), F.col(f"__le{i}").alias("bucket_count")) for i in range(len(LATENCY_BOUNDS))],
        F.struct(F.lit("+Inf").alias("le"), F.col("latency_count").alias("bucket_count")),
    )
    return wide.select(*by, F.inline(cells), "latency_sum", "latency_count")


def histogram_quantile(q: float, total: Column, cumulative: Sequence[Column]) -> Column:
    """Quantile interpolated inside the first bucket whose cumulative count
    reaches ``q * total`` (the first bucket starts at 0).  Landing in +Inf
    returns the largest finite bound."""
    rank = F.lit(q) * total
    expr = F.lit(LATENCY_BOUNDS[-1])
    for i in reversed(range(len(LATENCY_BOUNDS))):
        lo = 0.0 if i == 0 else LATENCY_BOUNDS[i - 1]
        c_lo = F.lit(0) if i == 0 else cumulative[i - 1]
        hi = LATENCY_BOUNDS[i]
        value = F.lit(lo) + (F.lit(hi) - F.lit(lo)) * (rank - c_lo) / (cumulative[i] - c_lo)
        expr = F.when(cumulative[i] >= rank, value).otherwise(expr)
    return expr


def slice_start(ts: str = "ts", slide_s: int = 15) -> Column:
    """Start of the slice of ``slide_s`` seconds since the epoch that a time lies in."""
    return F.window(ts, f"{slide_s} seconds")["start"]


def count_slices(events: DataFrame, by: Sequence[str], counts: Sequence[Column] = (), slide_s: int = 15) -> DataFrame:
    """Requests and further counts per slice and group.

    Slices can be added up: those of different parts of a log, and those that a
    window covers.  So events are counted once, however many windows hold them."""
    return events.groupBy(slice_start("ts", slide_s).alias("slice"), *by).agg(F.count(F.lit(1)).alias("requests"), *counts)


def trailing_windows(slices: DataFrame, by: Sequence[str], size_s: int = 60, slide_s: int = 15) -> DataFrame:
    """Sums of all counts over windows [w, w + size) for every w that is a multiple of the slide; empty windows give no row."""
    starts = F.array(*[F.col("slice") - F.expr(f"interval {back} seconds") for back in range(0, size_s, slide_s)])
    sums = [F.sum(c).alias(c) for c in slices.columns if c not in ("slice", *by)]
    return slices.withColumn("window_start", F.explode(starts)).groupBy("window_start", *by).agg(*sums)


def request_rate(events: DataFrame, by: Sequence[str] = ("method", "endpoint", "http_status"), size_s: int = 60, slide_s: int = 15) -> DataFrame:
    """Requests per second over each trailing window, per label set; empty windows give no row."""
    return with_rate(trailing_windows(count_slices(events, by, slide_s=slide_s), by, size_s, slide_s), size_s)


def with_rate(windows: DataFrame, size_s: int = 60) -> DataFrame:
    return windows.withColumn("rate", F.col("requests") / F.lit(float(size_s)))


def error_rates(events: DataFrame, by: Sequence[str] = ("endpoint",), size_s: int = 60, slide_s: int = 15) -> DataFrame:
    """Shares of client (4xx) and server (5xx) errors per trailing window and group."""
    between = lambda low: F.count_if(F.col("http_status").between(low, low + 99))
    slices = count_slices(events, by, [between(400).alias("client"), between(500).alias("server")], slide_s)
    share = lambda count: count / F.col("requests")
    return trailing_windows(slices, by, size_s, slide_s).select(
        "window_start", *by, "requests", share(F.col("client")).alias("client_error_share"),
        share(F.col("server")).alias("server_error_share"), share(F.col("client") + F.col("server")).alias("error_rate"),
    )


def latency_slices(events: DataFrame, by: Sequence[str] = ("endpoint",), slide_s: int = 15) -> DataFrame:
    """Per slice and group: request count and cumulative latency bucket counts."""
    return count_slices(events, by, _bucket_counts(), slide_s)


def with_quantile(wide: DataFrame, q: float = 0.95, name: str = "p95_latency_s") -> DataFrame:
    cum = [F.col(f"__le{i}") for i in range(len(LATENCY_BOUNDS))]
    return wide.withColumn(name, histogram_quantile(q, F.col("requests"), cum))


def latency_quantile(events: DataFrame, q: float = 0.95, by: Sequence[str] = ("endpoint",), size_s: int = 60, slide_s: int = 15) -> DataFrame:
    windows = trailing_windows(latency_slices(events, by, slide_s), by, size_s, slide_s)
    return with_quantile(windows, q).select("window_start", *by, "requests", "p95_latency_s")


def latency_quantiles_approx(events: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per endpoint and UTC day, from raw values.

    Each result is an actual latency whose rank is within ``1/accuracy`` of
    the requested one; memory per group is bounded by ``accuracy``, not by
    the group size."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    grouped = events.groupBy("endpoint", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_s", list(qs), accuracy).alias("__q"),
    )
    names = [f"p{int(round(q * 100))}" for q in qs]
    return grouped.select("endpoint", "day", "requests", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def late_event_audit(events: DataFrame, delay_s: float = 120.0, buckets: int = 64) -> DataFrame:
    """How many requests a watermark of ``delay_s`` would reject, per endpoint.

    A request's watermark is the largest ``ts`` among requests logged strictly
    earlier, minus the delay.  That running maximum is taken over logging time
    in buckets: each bucket's maximum is prefix-maxed over earlier buckets (a
    table of ``buckets`` rows), and a range window inside the bucket adds the
    rows logged earlier in it.  No task holds more than one bucket.
    """
    ev = events.select(
        "endpoint",
        F.unix_micros("ts").alias("__ts"),
        F.unix_micros("logged_ts").alias("__lg"),
    )
    ev = ev.withColumn("__b", quantile_bucket(ev, "__lg", buckets))
    per_bucket = ev.groupBy("__b").agg(F.max("__ts").alias("__bmax"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("__b", F.max("__bmax").over(earlier).alias("__prior"))
    within = Window.partitionBy("__b").orderBy("__lg").rangeBetween(Window.unboundedPreceding, -1)
    marked = ev.join(offsets, "__b").select(
        "endpoint",
        "__ts",
        (F.greatest(F.col("__prior"), F.max("__ts").over(within)) - F.lit(int(delay_s * 1_000_000))).alias("__wm"),
    )
    late = F.col("__ts") < F.col("__wm")
    return marked.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(late).alias("late_requests"),
        F.max(F.when(late, (F.col("__wm") - F.col("__ts")) / 1e6)).alias("max_lateness_s"),
    )
