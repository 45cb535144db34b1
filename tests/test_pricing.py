"""Price history: a hand-worked code, invariants, skew, approximations and the stream.

The survey lines built here (codes, prices, descriptions) are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from medlake.operators import pricing

COLUMNS = (
    "ndc_description string, ndc string, nadac_per_unit decimal(12,5), effective_date date, pricing_unit string, "
    "pharmacy_type_indicator string, otc string, explanation_code string, classification_for_rate_setting string, "
    "corresponding_generic_drug_nadac_per_unit string, corresponding_generic_drug_effective_date date, as_of_date date"
)


def line(ndc, price, effective, as_of, desc="DRUG 10 MG TABLET", unit="EA"):
    return (desc, ndc, None if price is None else Decimal(price), effective, unit, "C/I", "N", None, "G", None, None, as_of)


D = dt.date


def test_hand_worked_history(spark):
    rows = [
        line("00000000001", "1.00000", D(2024, 1, 3), D(2024, 1, 10)),
        line("00000000001", "1.00000", D(2024, 1, 3), D(2024, 1, 17)),
        line("00000000001", "1.00000", D(2024, 1, 3), D(2024, 1, 17)),  # exact repeat
        line("00000000001", "1.20000", D(2024, 2, 1), D(2024, 2, 7)),
        line("00000000001", "1.20000", D(2024, 2, 1), D(2024, 2, 14), desc="DRUG 10 MG TAB "),
        # the newest release goes back: the price effective 2024-03-01 is retracted
        line("00000000001", "1.50000", D(2024, 3, 1), D(2024, 3, 6)),
        line("00000000001", "1.20000", D(2024, 2, 1), D(2024, 3, 13), desc="DRUG 10MG TAB"),
        line("00000000002", "0.00000", D(2024, 1, 1), D(2024, 1, 3)),
        line("00000000002", "0.50000", D(2024, 1, 8), D(2024, 1, 10)),
        line("00000000003", None, D(2024, 1, 1), D(2024, 1, 3)),  # no price: ignored
    ]
    history = pricing.price_history(spark.createDataFrame(rows, COLUMNS))
    got = {(r["ndc"], str(r["nadac_per_unit"])): r for r in history.collect()}
    assert set(got) == {("00000000001", "1.00000"), ("00000000001", "1.20000"), ("00000000002", "0.00000"), ("00000000002", "0.50000")}
    a = got[("00000000001", "1.00000")]
    b = got[("00000000001", "1.20000")]
    assert a["end_date"] == D(2024, 1, 31) and a["is_first_price"] and not a["is_last_price"]
    assert a["dollar_change"] is None and a["change_type"] is None
    assert b["end_date"] == D(2024, 3, 19) and b["is_last_price"] and not b["is_first_price"]
    assert b["dollar_change"] == Decimal("0.20000") and b["percent_change"] == Decimal("0.200000") and b["change_type"] == 1
    assert b["nadac_description"] == "DRUG 10MG TAB"  # from the newest release
    c = got[("00000000002", "0.50000")]
    assert c["percent_change"] is None and c["dollar_change"] == Decimal("0.50000")  # previous price 0


def test_history_invariants_on_the_survey(spark, data_root):
    prices = spark.read.parquet(os.path.join(data_root, "sf0.01", "nadac_prices.parquet"))
    history = pricing.price_history(prices)
    flags = history.groupBy("ndc").agg(
        F.sum(F.col("is_first_price").cast("int")).alias("first"), F.sum(F.col("is_last_price").cast("int")).alias("last")
    )
    assert flags.where((F.col("first") != 1) | (F.col("last") != 1)).count() == 0
    codes = prices.where(
        F.col("ndc").isNotNull() & F.col("nadac_per_unit").isNotNull() & F.col("effective_date").isNotNull() & F.col("as_of_date").isNotNull()
    ).select("ndc").distinct()
    assert flags.count() == codes.count()
    # intervals with distinct starts never overlap
    from pyspark.sql.window import Window

    w = Window.partitionBy("ndc").orderBy("start_date", "nadac_per_unit", "pricing_unit")
    nxt = history.withColumn("next_start", F.lead("start_date").over(w))
    assert nxt.where(F.col("next_start").isNotNull() & (F.col("next_start") > F.col("start_date")) & (F.col("end_date") >= F.col("next_start"))).count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_root):
    prices = spark.read.parquet(os.path.join(data_root, "sf0.01", "nadac_prices.parquet"))
    a = sorted(tuple(r) for r in pricing.price_history(prices).collect())
    b = sorted(tuple(r) for r in pricing.price_history(prices.repartition(13, "as_of_date")).collect())
    assert a == b


def test_hot_code_is_reduced_before_the_window(spark):
    rows = [line("00000000009", "2.00000", D(2024, 1, 1), D(2024, 1, 1) + dt.timedelta(days=7 * i)) for i in range(300)]
    rows += [line("00000000009", "2.10000", D(2030, 6, 1), D(2030, 6, 5))]
    history = pricing.price_history(spark.createDataFrame(rows, COLUMNS))
    assert history.count() == 2
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan  # lines are reduced map-side before the shuffle


def test_approx_distinct_within_five_percent(spark, data_root):
    prices = spark.read.parquet(os.path.join(data_root, "sf0.1", "nadac_prices.parquet"))
    approx = {r["labeler"]: r["approx_ndcs"] for r in pricing.approx_distinct_ndcs_by_labeler(prices).collect()}
    exact = {
        r["labeler"]: r["n"]
        for r in prices.groupBy(F.substring("ndc", 1, 5).alias("labeler")).agg(F.countDistinct("ndc").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, data_root):
    prices = spark.read.parquet(os.path.join(data_root, "sf0.1", "nadac_prices.parquet"))
    current = pricing.price_history(prices).where("is_last_price")
    result = pricing.approx_price_quantiles(current, prices).collect()
    latest = prices.groupBy("ndc").agg(
        F.max(F.struct("as_of_date", "effective_date", "nadac_per_unit", "classification_for_rate_setting"))[
            "classification_for_rate_setting"
        ].alias("classification_for_rate_setting")
    )
    values = current.join(latest, "ndc", "left").select("pricing_unit", "classification_for_rate_setting", "nadac_per_unit").collect()
    groups = {}
    for v in values:
        groups.setdefault((v[0], v[1]), []).append(float(v[2]))
    for r in result:
        vals = sorted(groups[(r["pricing_unit"], r["classification_for_rate_setting"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_stream_of_releases_ends_equal_to_batch(spark):
    from medlake.streaming.price_history_stream import PriceHistoryStream

    rows = [
        line("00000000001", "1.00000", D(2024, 1, 3), D(2024, 1, 10)),
        line("00000000001", "1.20000", D(2024, 2, 1), D(2024, 2, 7)),
        line("00000000001", "1.50000", D(2024, 3, 1), D(2024, 3, 6)),
        line("00000000001", "1.20000", D(2024, 2, 1), D(2024, 3, 13)),
        line("00000000002", "0.50000", D(2024, 1, 8), D(2024, 1, 10)),
        line("00000000002", "0.40000", D(2024, 2, 8), D(2024, 2, 14)),
    ]
    root = tempfile.mkdtemp(prefix="medlake-stream-test-")
    source = os.path.join(root, "source")
    df = spark.createDataFrame(rows, COLUMNS)
    # releases arrive out of order, the newest (retracting) one first
    for i, release in enumerate([D(2024, 3, 13), D(2024, 1, 10), D(2024, 2, 7), D(2024, 3, 6)]):
        df.where(F.col("as_of_date") == release).write.mode("append").parquet(source)
    job = PriceHistoryStream(spark, source, os.path.join(root, "state"), buckets=4)
    job.run()
    job.run()  # a restart with no new files changes nothing
    df.where(F.col("as_of_date").isin(D(2024, 2, 14))).write.mode("append").parquet(source)
    job.run()
    expected = sorted(tuple(r) for r in pricing.price_history(df).collect())
    assert sorted(tuple(r) for r in job.published().collect()) == expected


def test_large_surveys_are_compared_in_more_tasks(spark, monkeypatch):
    """Made-up lines, each twice; more tasks than shuffles have by default share them."""
    monkeypatch.setattr(pricing, "LINES_COMPARED_AT_ONCE", 20)
    prices = spark.range(300).selectExpr(*[
        f"{"date_add(date'2025-01-01', cast(id % 150 AS int))" if name.endswith('date') else 'id % 150'} AS {name}" for name in pricing.SNAPSHOT_COLUMNS
    ])
    rows = pricing.price_snapshots(prices).select("ndc", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(row.ndc) for row in rows) == list(range(150))
    assert len({row.task for row in rows}) > 8
