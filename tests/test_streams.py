"""Streams restarted from their checkpoint give the batch result, with nothing lost or repeated."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from ledgerflow.models import boosting, regressors as R
from ledgerflow.operators import flows, samples
from ledgerflow.plans.scoring_jobs import score_parsed
from ledgerflow.sources.requests import distinct_requests
from ledgerflow.sources.tables import read_ledger, read_requests
from ledgerflow.streaming import flows as sflows, requests as srequests


def split_into_files(df, folder, parts):
    staging = f"{folder}/staging"
    df.repartition(parts).write.parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def deliver(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_and_period_streams_survive_restart(spark, sf001, tmp_path):
    acc, tx = read_ledger(spark, sf001)
    files = split_into_files(tx, str(tmp_path), 4)
    source, out, ckpt = f"{tmp_path}/source", f"{tmp_path}/partials", f"{tmp_path}/ckpt"
    deliver(files[:2], source)
    sflows.start_daily_partials(sflows.transaction_stream(spark, source, 1), out, ckpt).awaitTermination()
    deliver(files[2:], source)
    sflows.start_daily_partials(sflows.transaction_stream(spark, source, 1), out, ckpt).awaitTermination()
    sflows.start_daily_partials(sflows.transaction_stream(spark, source, 1), out, ckpt).awaitTermination()
    daily = sflows.merged_daily(spark, out)
    assert rows(sflows.daily_flows_from(daily, acc)) == rows(flows.daily_flows(acc, tx))
    assert rows(sflows.period_flows_from(daily, acc)) == rows(flows.period_flows(acc, tx))


def test_scoring_stream_survives_restart(spark, sf001, tmp_path):
    acc, tx = read_ledger(spark, sf001)
    train = samples.training_set(acc, tx).where("split = 'train'")
    model = boosting.boost(R.BoostSettings(n_estimators=3), train).model
    req = read_requests(spark, sf001)
    files = split_into_files(req, str(tmp_path), 3)
    source, out, ckpt = f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    deliver(files[:1], source)
    srequests.start_scoring(srequests.request_stream(spark, source, 1), model, out, ckpt).awaitTermination()
    deliver(files[1:], source)
    srequests.start_scoring(srequests.request_stream(spark, source, 1), model, out, ckpt).awaitTermination()
    streamed = srequests.scored_output(spark, out)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    batch = score_parsed(model, distinct_requests(req))
    key = ["request_id", "status", "reason"]
    assert rows(streamed.select(*key)) == rows(batch.select(*key))
    joined = streamed.alias("s").join(batch.alias("b"), "request_id").where(
        ~F.col("s.predicted_amount").eqNullSafe(F.col("b.predicted_amount")))
    assert joined.count() == 0
