"""Plan shape: pruned scans, no Python in the hot path, few shuffles."""

from textflow.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, data_dir):
    df = Q.word_count(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the columns the count needs are read from the scan.
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    # A partial count runs before the shuffle on the word.
    assert "partial_count" in plan


def test_null_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(Q.null_value_records(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNull(value)]" in plan


def test_replay_broadcasts_positions(spark, data_dir):
    plan = _plan(Q.records_to_replay(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan


def test_prefix_has_no_shuffle_beyond_dedup(spark, data_dir):
    plan = _plan(Q.prefix_records(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_running_counts_do_not_shuffle_every_word(spark, data_dir):
    for query in (Q.count_changelog, Q.trace_updates):
        plan = _plan(query(spark, f"{data_dir}/sf0.01"))
        # Only the rows per word and block go by word; records move whole.
        assert plan.count("Exchange hashpartitioning(word") == 1
        assert "Join" not in plan


def test_trending_words_start_from_stored_counts(spark, data_dir):
    plan = _plan(Q.trending_words(spark, f"{data_dir}/sf0.01"))
    assert "FileScan" not in plan and "Generate" not in plan


def _stream_plan(query) -> str:
    return query._jsq.explainInternal(False)


def test_streaming_plans(spark, data_dir, workdir):
    from textflow.sources.topic import read_record_stream
    from textflow.streaming import jobs

    def source():
        return read_record_stream(spark, f"{data_dir}/sf0.001", file_glob="text_log.parquet")

    now = {"availableNow": True}
    prefix = jobs.prefix_stream(source(), f"{workdir}/p", f"{workdir}/pck", now)
    prefix.awaitTermination()
    count = jobs.word_count_stream(source(), f"{workdir}/c", f"{workdir}/cck", now)
    count.awaitTermination()
    p, c = _stream_plan(prefix), _stream_plan(count)
    for plan in (p, c):
        assert "Python" not in plan and "ArrowEval" not in plan
    # The prefix job shuffles only to drop re-delivered copies.
    assert p.count("Exchange hashpartitioning") == 1 and "StreamingDeduplicate" in p
    # The count adds one shuffle, on the word, after a partial count.
    assert c.count("Exchange hashpartitioning") == 2
    assert "partial_count" in c and "StateStoreSave" in c
