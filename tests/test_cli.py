"""The command-line entry point of the streaming jobs."""

import pytest

from test_streaming import BATCHES, EXPECTED_UPDATES, stage
from textflow.__main__ import parse_args, run, trigger_of


def test_trigger_forms():
    assert trigger_of("available-now") == {"availableNow": True}
    assert trigger_of("once") == {"once": True}
    assert trigger_of("30 seconds") == {"processingTime": "30 seconds"}


def test_argument_checks():
    with pytest.raises(SystemExit):
        parse_args(["word-count", "--source", "/in", "--checkpoint", "/ck"])  # no sink
    with pytest.raises(SystemExit):
        parse_args(["split", "--kafka-bootstrap", "h:1", "--sink", "/o", "--checkpoint", "/ck"])
    with pytest.raises(SystemExit):
        parse_args(["traced-word-count", "--source", "/in", "--sink", "/o", "--checkpoint", "/ck"])
    args = parse_args(
        ["prefix", "--kafka-bootstrap", "h:1", "--topic", "text-in", "--sink-topic", "text-out",
         "--checkpoint", "/ck", "--kafka-option", "kafka.security.protocol=SASL_PLAINTEXT"]
    )
    assert args.sink_topic == "text-out" and args.kafka_option == ["kafka.security.protocol=SASL_PLAINTEXT"]


def test_only_folder_sources_keep_state_per_record_by_default():
    folder = ["word-count", "--source", "/in", "--sink", "/o", "--checkpoint", "/ck"]
    kafka = ["word-count", "--kafka-bootstrap", "h:1", "--topic", "t", "--sink", "/o", "--checkpoint", "/ck"]
    assert parse_args(folder).dedupe and not parse_args([*folder, "--no-dedupe"]).dedupe
    assert not parse_args(kafka).dedupe and parse_args([*kafka, "--dedupe"]).dedupe


def test_word_count_job_from_the_command_line(spark, workdir):
    src = f"{workdir}/in"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
    args = parse_args(
        ["word-count", "--source", src, "--sink", f"{workdir}/out", "--checkpoint", f"{workdir}/ck",
         "--max-files-per-trigger", "1", "--trigger", "available-now"]
    )
    run(spark, args).awaitTermination()
    rows = spark.read.parquet(f"{workdir}/out").collect()
    got = {}
    for r in rows:
        got.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert got == EXPECTED_UPDATES


def test_batch_jobs_from_the_command_line(spark, data_dir, workdir):
    from textflow.__main__ import parse_batch_args, run_batch
    from textflow.plans import queries as Q
    from textflow.sources.sinks import read_table

    folder = f"{data_dir}/sf0.001"
    source = f"{folder}/text_log.parquet"
    run_batch(spark, parse_batch_args(
        ["rebuild-store", "--source", source, "--store", f"{workdir}/store",
         "--group", "g", "--commit-log", f"{workdir}/commits"]
    ))
    counts = sorted(read_table(spark, f"{workdir}/store").collect())
    assert counts == sorted(Q.word_count(spark, folder).collect())
    # Resuming right after a rebuild finds nothing new: same totals, no updates.
    run_batch(spark, parse_batch_args(
        ["resume-count", "--source", source, "--store", f"{workdir}/store",
         "--group", "g", "--commit-log", f"{workdir}/commits", "--updates", f"{workdir}/updates"]
    ))
    assert sorted(read_table(spark, f"{workdir}/store").collect()) == counts
    assert spark.read.parquet(f"{workdir}/updates").count() == 0
    run_batch(spark, parse_batch_args(
        ["quarantine", "--source", source, "--clean", f"{workdir}/clean",
         "--quarantined", f"{workdir}/bad"]
    ))
    assert spark.read.parquet(f"{workdir}/bad").count() == Q.quarantine_text_log(spark, folder).count()
    with pytest.raises(SystemExit):
        parse_batch_args(["merge-store", "--source", source])
