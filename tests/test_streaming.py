"""Feed jobs: results equal the batch rules, and a restart neither loses nor repeats rows."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from tarmac.operators import profiling as prof
from tarmac.operators.cleaning import prepare_flights
from tarmac.sources.tables import read_recent_flights
from tarmac.streaming import feed as fd


def _split_feed(spark, sf01, parts=3):
    """Write the feed as several files, as if they arrived one after another."""
    folder = tempfile.mkdtemp(prefix="feed-")
    recent = read_recent_flights(spark, sf01).withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(c) for c in ("Year", "Month", "DayofMonth",
                                                        "FlightNum", "received_at")]), F.lit(parts)))
    for p in range(parts):
        recent.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}"))
    return folder


def _arrive(folder, inbox, p):
    src = os.path.join(folder, f"part{p}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(inbox, f"{p}-{name}"))


def test_restart_appends_each_row_once(spark, sf01):
    folder = _split_feed(spark, sf01)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    work = tempfile.mkdtemp(prefix="stream-")
    table, audit = os.path.join(work, "prepared"), os.path.join(work, "audit")
    checkpoints = os.path.join(work, "checkpoints")
    counts = os.path.join(work, "by_carrier")
    stream = fd.read_feed(spark, inbox, max_files_per_trigger=1, schema=fd.feed_schema())
    for q in fd.run_prepare(stream, table, audit, checkpoints):
        q.awaitTermination()
    for p in range(3):
        _arrive(folder, inbox, p)
        stream = fd.read_feed(spark, inbox, max_files_per_trigger=1)
        for q in fd.run_prepare(stream, table, audit, checkpoints):
            q.awaitTermination()
        agg = fd.publish_snapshot(fd.delay_by_carrier(stream), counts,
                                  os.path.join(checkpoints, "carrier"))
        agg.awaitTermination()
    batch = prepare_flights(read_recent_flights(spark, sf01), passthrough=("received_at",))
    assert_same_rows(spark.read.parquet(table), [tuple(r) for r in batch.prepared.collect()])
    assert_same_rows(spark.read.parquet(audit), [tuple(r) for r in batch.audit.collect()])
    want = prof.mean_delay_by(batch.prepared, ["UniqueCarrier"])
    assert_same_rows(fd.read_snapshot(spark, counts), [tuple(r) for r in want.collect()])
    assert spark.read.parquet(counts).select("batch").distinct().count() >= 3


def test_flight_dates_count_late_records_under_their_date(spark, sf01):
    work = tempfile.mkdtemp(prefix="dates-")
    stream = fd.read_feed(spark, sf01, file_glob="flights_recent.parquet")
    table = os.path.join(work, "by_date")
    fd.publish_snapshot(fd.flight_counts_by_date(stream), table,
                        os.path.join(work, "checkpoint")).awaitTermination()
    got = fd.read_snapshot(spark, table)
    prepared = prepare_flights(read_recent_flights(spark, sf01)).prepared
    assert got.agg(F.sum("flights")).first()[0] <= prepared.count()
    late = read_recent_flights(spark, sf01).filter(
        F.datediff(F.to_date("received_at"), F.make_date(
            F.col("Year").try_cast("int"), F.col("Month").try_cast("int"),
            F.col("DayofMonth").try_cast("int"))) > 1).count()
    assert late > 0
    assert got.select(F.min("flight_date")).first()[0].year == 2008


def test_scoring_stream_restarts_and_matches_batch(spark, sf01):
    from tarmac.operators import model as mdl
    from tarmac.operators import training as trn
    from tarmac.sources.tables import read_flights
    fitted = trn.train(read_flights(spark, sf01), tempfile.mkdtemp(prefix="stream-model-"))
    model = mdl.load_model(fitted.model_dir)
    folder = _split_feed(spark, sf01)
    inbox = tempfile.mkdtemp(prefix="score-inbox-")
    work = tempfile.mkdtemp(prefix="score-stream-")
    table, checkpoint = os.path.join(work, "scored"), os.path.join(work, "checkpoint")
    for p in range(3):
        _arrive(folder, inbox, p)
        fd.append_to_table(fd.scored_feed(fd.read_feed(spark, inbox), model), table,
                           checkpoint).awaitTermination()
    batch = mdl.score(model, trn.prepare_feed(read_recent_flights(spark, sf01)))
    assert_same_rows(spark.read.parquet(table), [tuple(r) for r in batch.collect()])


def test_feed_table_of_many_files(spark, sf001, tmp_path):
    from tarmac.plans import streams
    from tarmac.sources.tables import read_recent_flights

    read_recent_flights(spark, sf001).repartition(3).write.parquet(str(tmp_path / "flights_recent.parquet"))
    one, many = (streams.stream_delay_by_carrier(spark, folder).collect() for folder in (sf001, str(tmp_path)))
    assert sorted(map(str, one)) == sorted(map(str, many)) and one
