"""Reference SQL of the batch queries, for checking them with DuckDB.

Each constant states in plain SQL (DuckDB dialect) what one query of
``textflow.plans.queries`` returns, over views named ``text_log``,
``offset_commits``, ``output_log`` and ``count_store``. The tests run both and
compare the rows. They are specifications, written for clarity rather than
speed.

DuckDB has no lenient UTF-8 decoder, so ``repaired_text`` spells one out: the
bytes are written as hex tokens, each well-formed sequence (Unicode Table 3-7)
is kept, and each maximal ill-formed subsequence becomes EF BF BD (U+FFFD).
DuckDB lower-cases U+0130 to a plain ``i``; Unicode's default full mapping,
which Spark follows, gives ``i`` plus U+0307, so that is spelled out too.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F] "

# Well-formed UTF-8 byte sequences as hex tokens, longest first (Table 3-7).
_WELL_FORMED = [
    "F0 (?:9[0-9A-F]|[AB][0-9A-F]) " + _CONT * 2,
    "F[1-3] " + _CONT * 3,
    "F4 8[0-9A-F] " + _CONT * 2,
    "E0 [AB][0-9A-F] " + _CONT,
    "E[1-9A-CEF] " + _CONT * 2,
    "ED [89][0-9A-F] " + _CONT,
    "(?:C[2-9A-F]|D[0-9A-F]) " + _CONT,
    "[0-7][0-9A-F] ",
]

# Proper prefixes of well-formed sequences (maximal subparts), longest first,
# then any single byte.
_ILL_FORMED = [
    "F0 (?:9[0-9A-F]|[AB][0-9A-F]) " + _CONT,
    "F[1-3] " + _CONT * 2,
    "F4 8[0-9A-F] " + _CONT,
    "F0 (?:9[0-9A-F]|[AB][0-9A-F]) ",
    "F[1-3] " + _CONT,
    "F4 8[0-9A-F] ",
    "E0 [AB][0-9A-F] ",
    "E[1-9A-CEF] " + _CONT,
    "ED [89][0-9A-F] ",
    "[0-9A-F][0-9A-F] ",
]


def repaired_text(col: str) -> str:
    """DuckDB expression: the bytes of ``col`` decoded as UTF-8 with U+FFFD
    for each maximal ill-formed subsequence; null stays null."""
    tokens = f"regexp_replace(hex({col}), '(..)', '\\1 ', 'g')"
    good, bad = "|".join(_WELL_FORMED), "|".join(_ILL_FORMED)
    marked = f"regexp_replace({tokens}, '({good})|({bad})', '\\1~\\2!', 'g')"
    kept = f"regexp_replace({marked}, '~!', '', 'g')"
    fixed = f"regexp_replace({kept}, '~[^!]*!', 'EF BF BD ', 'g')"
    return f"decode(unhex(replace({fixed}, ' ', '')))"


def well_formed(col: str) -> str:
    """DuckDB predicate: ``col`` is non-null, well-formed UTF-8."""
    return f"({col} IS NOT NULL AND try(decode({col})) IS NOT NULL)"


def _lower(col: str) -> str:
    return f"lower(replace({col}, chr(304), 'i' || chr(775)))"


def _word_list(col: str) -> str:
    return (
        f"CASE WHEN {col} = '' OR regexp_matches({col}, '^\\W+\\w') "
        f"THEN list_prepend('', regexp_extract_all({col}, '\\w+')) "
        f"ELSE regexp_extract_all({col}, '\\w+') END"
    )


def _signed_long(col: str) -> str:
    u = f"(('0x' || hex({col}))::UBIGINT)::HUGEINT"
    return (
        f"CASE WHEN octet_length({col}) = 8 THEN (CASE WHEN {u} >= 9223372036854775808 "
        f"THEN {u} - 18446744073709551616 ELSE {u} END)::BIGINT END"
    )


_RECORDS = "records AS (SELECT DISTINCT * FROM text_log)"
_DECODED = (
    "decoded AS (SELECT topic, \"partition\", \"offset\", "
    f"{repaired_text('key')} AS key, {repaired_text('value')} AS value FROM records)"
)


def _occurrences(lower: bool) -> str:
    text = _lower("value") if lower else "value"
    return (
        f"texts AS (SELECT topic, \"partition\", \"offset\", key, {text} AS v FROM decoded "
        "WHERE value IS NOT NULL), "
        f"lists AS (SELECT topic, \"partition\", \"offset\", key, {_word_list('v')} AS ws FROM texts), "
        "occurrences AS (SELECT topic, \"partition\", \"offset\", key, "
        "(generate_subscripts(ws, 1) - 1)::BIGINT AS pos, unnest(ws) AS word FROM lists)"
    )


_WORDS = f"WITH {_RECORDS}, {_DECODED}, {_occurrences(True)}"
_CASED_WORDS = f"WITH {_RECORDS}, {_DECODED}, {_occurrences(False)}"
_COUNTS = f"{_WORDS}, counts AS (SELECT word, count(*)::BIGINT AS count FROM occurrences GROUP BY word)"

READ_TEXT_LOG_SQL = "SELECT DISTINCT * FROM text_log"

DECODE_RECORDS_SQL = f"WITH {_RECORDS}, {_DECODED} SELECT \"partition\", \"offset\", key, value FROM decoded"

ENCODE_TEXT_RECORDS_SQL = (
    f"WITH {_RECORDS}, {_DECODED} SELECT \"partition\", \"offset\", "
    "encode(key) AS key, encode(value) AS value FROM decoded"
)

PREFIX_RECORDS_SQL = (
    f"WITH {_RECORDS}, {_DECODED} SELECT \"partition\", \"offset\", key, "
    "'Transformed in Kafka Streams: ' || coalesce(value, 'null') AS value FROM decoded"
)

SPLIT_WORDS_SQL = f"{_CASED_WORDS} SELECT \"partition\", \"offset\", pos, key, word FROM occurrences"

LOWERCASE_WORDS_SQL = f"{_WORDS} SELECT \"partition\", \"offset\", pos, key, word FROM occurrences"

REKEY_BY_WORD_SQL = (
    f"{_WORDS} SELECT \"partition\", \"offset\", pos, word AS key, word AS value FROM occurrences"
)

WORD_COUNT_SQL = f"{_COUNTS} SELECT word, count FROM counts"

WORD_COUNT_BY_PARTITION_SQL = (
    f"{_WORDS} SELECT topic, \"partition\", word, count(*)::BIGINT AS count FROM occurrences GROUP BY ALL"
)

DISTINCT_WORDS_SQL = (
    f"{_WORDS} SELECT count(DISTINCT word)::BIGINT AS distinct_words, "
    "count(*)::BIGINT AS total_words FROM occurrences"
)

COUNT_CHANGELOG_SQL = (
    f"{_WORDS} SELECT \"partition\", \"offset\", pos, word, (row_number() OVER "
    "(PARTITION BY word ORDER BY \"partition\", \"offset\", pos))::BIGINT AS count FROM occurrences"
)

TRACE_WORDS_SQL = (
    f"{_WORDS} SELECT \"partition\", \"offset\", pos, "
    "printf('Word: (%s, %s)', coalesce(key, 'null'), word) AS line FROM occurrences"
)

TRACE_UPDATES_SQL = (
    f"{_WORDS}, changelog AS (SELECT \"partition\", \"offset\", pos, word, row_number() OVER "
    "(PARTITION BY word ORDER BY \"partition\", \"offset\", pos) AS count FROM occurrences) "
    "SELECT \"partition\", \"offset\", pos, printf('Outgoing record (%s, %d)', word, count) AS line "
    "FROM changelog"
)

ENCODE_COUNT_UPDATES_SQL = (
    f"{_COUNTS} SELECT word, encode(word) AS key, "
    "unhex(lpad(hex(count), 16, '0')) AS value FROM counts"
)

RECORDS_PER_KEY_SQL = (
    f"WITH {_RECORDS}, {_DECODED} SELECT key, count(*)::BIGINT AS records FROM decoded "
    "WHERE key IS NOT NULL GROUP BY key"
)

NULL_VALUE_RECORDS_SQL = (
    f"WITH {_RECORDS} SELECT \"partition\", \"offset\", key, \"timestamp\" FROM records "
    "WHERE value IS NULL"
)

MALFORMED_TEXT_RECORDS_SQL = (
    f"WITH {_RECORDS}, flagged AS (SELECT \"partition\", \"offset\", "
    f"(key IS NOT NULL AND NOT {well_formed('key')}) AS bad_key, "
    f"(value IS NOT NULL AND NOT {well_formed('value')}) AS bad_value FROM records) "
    "SELECT * FROM flagged WHERE bad_key OR bad_value"
)

QUARANTINE_TEXT_LOG_SQL = (
    f"WITH {_RECORDS}, flagged AS (SELECT \"partition\", \"offset\", key, value, CASE "
    "WHEN value IS NULL THEN 'null_value' "
    f"WHEN NOT {well_formed('value')} THEN 'invalid_value' "
    f"WHEN key IS NOT NULL AND NOT {well_formed('key')} THEN 'invalid_key' END AS reason "
    "FROM records) SELECT * FROM flagged WHERE reason IS NOT NULL"
)

REPEATED_DELIVERIES_SQL = (
    "SELECT topic, \"partition\", \"offset\", count(*)::BIGINT AS copies FROM text_log "
    "GROUP BY ALL HAVING count(*) > 1"
)

PRODUCER_RETRY_RECORDS_SQL = (
    f"WITH {_RECORDS}, ordered AS (SELECT \"partition\", \"offset\", key, value, \"timestamp\", "
    "lag(\"offset\") OVER w AS prev_offset, lag(key) OVER w AS prev_key, "
    "lag(value) OVER w AS prev_value, lag(\"timestamp\") OVER w AS prev_ts FROM records "
    "WINDOW w AS (PARTITION BY topic, \"partition\" ORDER BY \"offset\")) "
    "SELECT \"partition\", \"offset\", prev_offset FROM ordered WHERE prev_offset IS NOT NULL "
    "AND key IS NOT DISTINCT FROM prev_key AND value IS NOT DISTINCT FROM prev_value "
    "AND \"timestamp\" IS NOT DISTINCT FROM prev_ts"
)

PARTITION_OFFSET_RANGES_SQL = (
    f"WITH {_RECORDS}, marked AS (SELECT *, max(\"timestamp\") OVER (PARTITION BY topic, "
    "\"partition\" ORDER BY \"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before "
    "FROM records) SELECT topic, \"partition\", min(\"offset\") AS first_offset, "
    "max(\"offset\") AS last_offset, count(*)::BIGINT AS records, "
    "(max(\"offset\") - min(\"offset\") + 1 - count(*))::BIGINT AS missing_offsets, "
    "min(\"timestamp\") AS min_time, max(\"timestamp\") AS max_time, "
    "count(*) FILTER (WHERE \"timestamp\" < before)::BIGINT AS late_records "
    "FROM marked GROUP BY topic, \"partition\""
)

LATE_RECORDS_SQL = (
    f"WITH {_RECORDS}, marked AS (SELECT *, max(\"timestamp\") OVER (PARTITION BY topic, "
    "\"partition\" ORDER BY \"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS "
    "latest_before FROM records) SELECT \"partition\", \"offset\", \"timestamp\", latest_before, "
    "(epoch_ms(latest_before) - epoch_ms(\"timestamp\"))::BIGINT AS lateness_ms FROM marked "
    "WHERE \"timestamp\" < latest_before"
)

_LATEST_COMMITS = (
    "latest AS (SELECT group_id, topic, \"partition\", committed_offset, commit_time FROM "
    "(SELECT *, row_number() OVER (PARTITION BY group_id, topic, \"partition\" "
    "ORDER BY commit_time DESC, committed_offset DESC) AS rn FROM offset_commits) WHERE rn = 1)"
)

LATEST_COMMITTED_OFFSETS_SQL = f"WITH {_LATEST_COMMITS} SELECT * FROM latest"

OFFSET_COMMIT_REWINDS_SQL = (
    "WITH commits AS (SELECT DISTINCT group_id, topic, \"partition\", commit_time, "
    "committed_offset FROM offset_commits), ordered AS (SELECT *, lag(committed_offset) OVER "
    "(PARTITION BY group_id, topic, \"partition\" ORDER BY commit_time, committed_offset) "
    "AS previous_offset FROM commits) SELECT * FROM ordered WHERE committed_offset < previous_offset"
)

_POSITIONS = (
    f"{_RECORDS}, {_LATEST_COMMITS}, "
    "ends AS (SELECT topic, \"partition\", max(\"offset\") + 1 AS log_end_offset FROM records "
    "GROUP BY ALL), groups AS (SELECT DISTINCT group_id FROM offset_commits), "
    "positions AS (SELECT g.group_id, e.topic, e.\"partition\", l.committed_offset, "
    "e.log_end_offset, coalesce(l.committed_offset > e.log_end_offset, false) AS out_of_range "
    "FROM groups g CROSS JOIN ends e LEFT JOIN latest l ON l.group_id = g.group_id "
    "AND l.topic = e.topic AND l.\"partition\" = e.\"partition\"), "
    "replay AS (SELECT p.group_id, r.topic, r.\"partition\", r.\"offset\" FROM positions p "
    "JOIN records r ON r.topic = p.topic AND r.\"partition\" = p.\"partition\" "
    "WHERE p.committed_offset IS NULL OR p.out_of_range OR r.\"offset\" >= p.committed_offset)"
)

CONSUMER_LAG_SQL = (
    f"WITH {_POSITIONS} SELECT p.group_id, p.topic, p.\"partition\", p.committed_offset, "
    "p.log_end_offset, (SELECT count(*) FROM replay x WHERE x.group_id = p.group_id AND "
    "x.topic = p.topic AND x.\"partition\" = p.\"partition\")::BIGINT AS pending_records, "
    "p.out_of_range FROM positions p"
)

RECORDS_TO_REPLAY_SQL = f"WITH {_POSITIONS} SELECT * FROM replay"

CONSUMER_GROUP_SUMMARY_SQL = (
    f"WITH {_POSITIONS}, lag AS (SELECT p.group_id, p.committed_offset, p.out_of_range, "
    "(SELECT count(*) FROM replay x WHERE x.group_id = p.group_id AND x.topic = p.topic AND "
    "x.\"partition\" = p.\"partition\") AS pending FROM positions p) "
    "SELECT l.group_id, count(*)::BIGINT AS partitions, "
    "count(l.committed_offset)::BIGINT AS committed_partitions, "
    "count(*) FILTER (WHERE l.out_of_range)::BIGINT AS out_of_range_partitions, "
    "sum(l.pending)::BIGINT AS pending_records, "
    "(SELECT max(c.commit_time) FROM offset_commits c WHERE c.group_id = l.group_id) "
    "AS last_commit_time FROM lag l GROUP BY l.group_id"
)

NEXT_COMMITTED_OFFSETS_SQL = (
    "SELECT 'counter-v2' AS group_id, topic, \"partition\", max(\"offset\") + 1 AS committed_offset "
    "FROM text_log GROUP BY topic, \"partition\""
)

_OUTPUT_DECODED = (
    "out_decoded AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", key, value, "
    f"{repaired_text('key')} AS word, {_signed_long('value')} AS count, "
    f"CASE WHEN {well_formed('key')} AND value IS NULL THEN 'tombstone' "
    f"WHEN {well_formed('key')} AND {_signed_long('value')} >= 1 THEN 'update' "
    "ELSE 'invalid' END AS kind FROM output_log)"
)

DECODE_OUTPUT_LOG_SQL = (
    f"WITH {_OUTPUT_DECODED} SELECT \"partition\", \"offset\", word, count, kind FROM out_decoded"
)

COMPACT_OUTPUT_LOG_SQL = (
    f"WITH {_OUTPUT_DECODED} SELECT r.* FROM output_log r JOIN (SELECT topic, \"partition\", \"offset\" "
    "FROM out_decoded QUALIFY kind = 'invalid' OR row_number() OVER (PARTITION BY topic, \"partition\", key, "
    "kind = 'invalid' ORDER BY \"offset\" DESC) = 1) k USING (topic, \"partition\", \"offset\")"
)

OUTPUT_LOG_QUARANTINE_SQL = (
    "WITH flagged AS (SELECT \"partition\", \"offset\", key, value, CASE "
    "WHEN key IS NULL THEN 'null_key' "
    f"WHEN NOT {well_formed('key')} THEN 'invalid_key' "
    "WHEN value IS NULL THEN NULL "
    "WHEN octet_length(value) <> 8 THEN 'wrong_length' "
    f"WHEN {_signed_long('value')} < 1 THEN 'not_positive' END AS reason FROM output_log) "
    "SELECT * FROM flagged WHERE reason IS NOT NULL"
)

_TOPIC_COUNTS = (
    f"{_OUTPUT_DECODED}, events AS (SELECT * FROM out_decoded WHERE kind IN ('update', 'tombstone')), "
    "per_partition AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY word, topic, "
    "\"partition\" ORDER BY \"offset\" DESC) AS rn FROM events) WHERE rn = 1), "
    "per_word AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY "
    "\"timestamp\" DESC, \"partition\" DESC) AS rn2 FROM per_partition) WHERE rn2 = 1), "
    "topic_counts AS (SELECT word, count, \"partition\", \"offset\" FROM per_word "
    "WHERE kind = 'update')"
)

CHANGELOG_LATEST_COUNTS_SQL = f"WITH {_TOPIC_COUNTS} SELECT * FROM topic_counts"

CHANGELOG_REGRESSIONS_SQL = (
    f"WITH {_OUTPUT_DECODED}, updates AS (SELECT \"partition\", \"offset\", word, count, "
    "lag(count) OVER (PARTITION BY topic, \"partition\", word ORDER BY \"offset\") AS previous_count "
    "FROM out_decoded WHERE kind = 'update') SELECT \"partition\", \"offset\", word, previous_count, "
    "count, CASE WHEN count = previous_count THEN 'repeat' ELSE 'drop' END AS kind FROM updates "
    "WHERE count <= previous_count"
)

STORE_CHANGELOG_RECONCILE_SQL = (
    f"WITH {_TOPIC_COUNTS} SELECT coalesce(s.word, t.word) AS word, s.count AS store_count, "
    "t.count AS topic_count FROM count_store s FULL OUTER JOIN topic_counts t ON s.word = t.word "
    "WHERE s.count IS DISTINCT FROM t.count"
)

MERGE_COUNTS_INTO_STORE_SQL = (
    f"{_COUNTS} SELECT coalesce(s.word, c.word) AS word, "
    "(coalesce(s.count, 0) + coalesce(c.count, 0))::BIGINT AS count "
    "FROM count_store s FULL OUTER JOIN counts c ON s.word = c.word"
)

REBUILD_COUNT_STORE_SQL = WORD_COUNT_SQL

_REPLAYED_COUNTS = (
    f"{_RECORDS}, {_LATEST_COMMITS}, "
    "ends AS (SELECT topic, \"partition\", max(\"offset\") + 1 AS log_end_offset FROM records "
    "GROUP BY ALL), starts AS (SELECT e.topic, e.\"partition\", CASE WHEN l.committed_offset "
    "<= e.log_end_offset THEN l.committed_offset END AS start_offset FROM ends e LEFT JOIN latest l "
    "ON l.group_id = 'counter-v2' AND l.topic = e.topic AND l.\"partition\" = e.\"partition\"), "
    "replayed AS (SELECT r.* FROM records r JOIN starts s ON r.topic = s.topic AND "
    "r.\"partition\" = s.\"partition\" WHERE s.start_offset IS NULL OR r.\"offset\" >= s.start_offset), "
    f"decoded AS (SELECT topic, \"partition\", \"offset\", {repaired_text('key')} AS key, "
    f"{repaired_text('value')} AS value FROM replayed), {_occurrences(True)}, "
    "counts AS (SELECT word, count(*)::BIGINT AS count FROM occurrences GROUP BY word)"
)

RESUME_COUNTS_FROM_STORE_SQL = (
    f"WITH {_REPLAYED_COUNTS} SELECT coalesce(s.word, c.word) AS word, "
    "(coalesce(s.count, 0) + coalesce(c.count, 0))::BIGINT AS count "
    "FROM count_store s FULL OUTER JOIN counts c ON s.word = c.word"
)

RESUME_UPDATE_ROWS_SQL = (
    f"WITH {_REPLAYED_COUNTS}, totals AS (SELECT c.word, (coalesce(s.count, 0) + c.count)::BIGINT "
    "AS count FROM counts c LEFT JOIN count_store s ON s.word = c.word) "
    "SELECT word, count, unhex(lpad(hex(count), 16, '0')) AS value FROM totals"
)

PROCESSING_DELAYS_SQL = (
    f"WITH {_RECORDS}, ends AS (SELECT topic, \"partition\", max(\"offset\") + 1 AS log_end FROM records GROUP BY ALL), "
    "groups AS (SELECT DISTINCT group_id FROM offset_commits), "
    "covering AS (SELECT c.* FROM offset_commits c JOIN ends e ON c.topic = e.topic AND "
    "c.\"partition\" = e.\"partition\" AND c.committed_offset <= e.log_end), "
    "delays AS (SELECT g.group_id, r.topic, r.\"partition\", (SELECT min(epoch_us(c.commit_time)) FROM covering c "
    "WHERE c.group_id = g.group_id AND c.topic = r.topic AND c.\"partition\" = r.\"partition\" AND "
    "c.committed_offset > r.\"offset\") - epoch_us(r.timestamp) AS delay FROM records r, groups g), "
    "ranked AS (SELECT *, row_number() OVER w AS place, count(delay) OVER (PARTITION BY group_id, topic, \"partition\") "
    "AS n FROM delays WINDOW w AS (PARTITION BY group_id, topic, \"partition\" ORDER BY delay NULLS LAST)) "
    "SELECT group_id, topic, \"partition\", count(*) AS records, count(delay) AS processed_records, "
    "(min(delay) FILTER (place = (n + 1) // 2) + min(delay) FILTER (place = n // 2 + 1)) / 2e6::DOUBLE AS median_delay, "
    "max(delay) / 1e6::DOUBLE AS max_delay FROM ranked GROUP BY ALL"
)

# Only letters, marks and numbers of other scripts make a word \W for ASCII rules.
BROKEN_WORDS_SQL = (
    f"WITH {_RECORDS}, {_DECODED}, full_words AS (SELECT unnest(regexp_extract_all({_lower('value')}, "
    "'[\\p{L}\\p{M}\\p{N}_]+')) AS word FROM decoded) SELECT word, count(*) AS occurrences, "
    "regexp_extract_all(word, '\\w+') AS fragments FROM full_words "
    "WHERE regexp_matches(word, '\\W') AND regexp_matches(word, '[\\p{L}\\p{N}]') GROUP BY word"
)

TRENDING_WORDS_SQL = (
    f"WITH {_RECORDS}, decoded AS (SELECT timestamp, {repaired_text('value')} AS value FROM records), "
    f"texts AS (SELECT timestamp, {_lower('value')} AS v FROM decoded WHERE value IS NOT NULL), "
    f"found AS (SELECT date_trunc('week', timestamp)::DATE AS week, unnest({_word_list('v')}) AS word FROM texts), "
    "counts AS (SELECT week, word, count(*) AS c FROM found GROUP BY ALL), "
    "totals AS (SELECT week, sum(c)::BIGINT AS t FROM counts GROUP BY week), "
    "pairs AS (SELECT a.week, a.word, a.c, coalesce(b.c, 0) AS p, t.t AS c_all, u.t AS p_all FROM counts a "
    "JOIN totals t ON t.week = a.week JOIN totals u ON u.week = a.week - 7 "
    "LEFT JOIN counts b ON b.week = a.week - 7 AND b.word = a.word), "
    "shares AS (SELECT *, (c + p) / (c_all + p_all) AS s FROM pairs WHERE c::HUGEINT * p_all > p::HUGEINT * c_all), "
    "scores AS (SELECT *, 2 * (c * ln(c / (c_all * s)) + CASE WHEN p = 0 THEN 0 ELSE p * ln(p / (p_all * s)) END) "
    "AS score FROM shares) SELECT week, row_number() OVER (PARTITION BY week ORDER BY round(score, 9) DESC, word)::INT AS rank, "
    "word, c AS count, p AS previous_count, score FROM scores QUALIFY rank <= 20"
)

ENCODE_PREFIXED_RECORDS_SQL = (
    f"WITH {_RECORDS}, {_DECODED} SELECT \"partition\", \"offset\", encode(key) AS key, "
    "encode('Transformed in Kafka Streams: ' || coalesce(value, 'null')) AS value FROM decoded"
)

ENCODE_SPLIT_RECORDS_SQL = (
    f"{_CASED_WORDS} SELECT \"partition\", \"offset\", pos, encode(key) AS key, "
    "encode(word) AS value FROM occurrences"
)

WORD_TOTALS_SQL = (
    f"{_COUNTS} SELECT word, count, unhex(lpad(hex(count), 16, '0')) AS value FROM counts"
)

TRACED_WORD_TOTALS_SQL = f"{_COUNTS} SELECT word, count, count AS lines FROM counts"

LATEST_WORD_COUNTS_SQL = f"WITH {_TOPIC_COUNTS} SELECT word, count FROM topic_counts"

ERASE_RECORD_KEYS_SQL = (
    f"WITH {_RECORDS}, decoded AS (SELECT topic, \"partition\", \"offset\", key, {repaired_text('value')} AS value "
    f"FROM records), {_occurrences(True)}, counts AS (SELECT word, "
    "count(*) FILTER (WHERE key IS NOT DISTINCT FROM encode('sess-00000000c0')) AS erased_count, "
    "count(*) FILTER (WHERE key IS DISTINCT FROM encode('sess-00000000c0')) AS count FROM occurrences GROUP BY word) "
    "SELECT word, erased_count, count, CASE WHEN count > 0 THEN unhex(lpad(hex(count), 16, '0')) END AS value "
    "FROM counts WHERE erased_count > 0"
)

REPAIR_PUBLISHED_COUNTS_SQL = (
    f"{_COUNTS}, {_TOPIC_COUNTS}, own AS (SELECT * FROM topic_counts WHERE regexp_full_match(word, '[a-z0-9_]*')), "
    "joined AS (SELECT coalesce(p.word, c.word) AS word, coalesce(p.count, 0) AS published_count, "
    "coalesce(c.count, 0) AS count FROM own p FULL OUTER JOIN counts c ON p.word = c.word) "
    "SELECT word, published_count, count, CASE WHEN count > 0 THEN unhex(lpad(hex(count), 16, '0')) END AS value "
    "FROM joined WHERE published_count <> count"
)

RESTORE_TEXT_LOG_SQL = (
    f"WITH {_RECORDS} SELECT key, value, topic, \"partition\", row_number() OVER (PARTITION BY topic, \"partition\" "
    "ORDER BY \"offset\") - 1 AS \"offset\", \"timestamp\", timestampType, \"offset\" AS old_offset FROM records"
)

_FULL_WORDS = (
    f"{_RECORDS}, {_DECODED}, texts AS (SELECT list_filter(regexp_extract_all({_lower('value')}, "
    "'[\\p{L}\\p{M}\\p{N}_]+'), lambda w: regexp_matches(w, '[\\p{L}\\p{N}]')) AS ws FROM decoded WHERE value IS NOT NULL)"
)

PHRASE_CANDIDATES_SQL = (
    f"WITH {_FULL_WORDS}, places AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM texts), "
    "pairs AS (SELECT ws[i] AS first_word, ws[i + 1] AS second_word, count(*) AS count FROM places GROUP BY ALL), "
    "totals AS (SELECT *, sum(count) OVER () AS n, sum(count) OVER (PARTITION BY first_word) AS f, "
    "sum(count) OVER (PARTITION BY second_word) AS s FROM pairs) "
    "SELECT first_word, second_word, count, (count * n)::DOUBLE / (f * s)::DOUBLE AS lift FROM totals "
    "WHERE count >= 5 AND count * n > f * s"
)

# Compares every word with every word that is frequent enough.
LIKELY_MISSPELLINGS_SQL = (
    f"WITH {_FULL_WORDS}, found AS (SELECT unnest(ws) AS word FROM texts), "
    "counts AS (SELECT word, count(*) AS count, length(word) AS n FROM found "
    "WHERE regexp_full_match(word, '[\\p{L}\\p{M}]{5,}') GROUP BY word), "
    "pairs AS (SELECT a.word, a.count, b.word AS correction, b.count AS correction_count, a.n AS n, b.n AS m "
    "FROM counts a JOIN counts b ON b.count >= 10 * a.count AND abs(a.n - b.n) <= 1), "
    "near AS (SELECT * FROM pairs WHERE len(list_filter(range(1, greatest(n, m) + 1), lambda i: CASE "
    "WHEN n > m THEN left(word, i - 1) || substr(word, i + 1) = correction "
    "WHEN n < m THEN left(correction, i - 1) || substr(correction, i + 1) = word "
    "ELSE left(word, i - 1) = left(correction, i - 1) AND (substr(word, i + 1) = substr(correction, i + 1) OR "
    "(substr(word, i, 1) = substr(correction, i + 1, 1) AND substr(word, i + 1, 1) = substr(correction, i, 1) "
    "AND substr(word, i + 2) = substr(correction, i + 2))) END)) > 0) "
    "SELECT word, count, correction, correction_count FROM near "
    "QUALIFY row_number() OVER (PARTITION BY word ORDER BY correction_count DESC, correction) = 1"
)

# Query name -> reference SQL, for the queries whose result SQL can state.
REFERENCE_SQL = {
    "read_text_log": READ_TEXT_LOG_SQL,
    "decode_records": DECODE_RECORDS_SQL,
    "encode_text_records": ENCODE_TEXT_RECORDS_SQL,
    "prefix_records": PREFIX_RECORDS_SQL,
    "split_words": SPLIT_WORDS_SQL,
    "lowercase_words": LOWERCASE_WORDS_SQL,
    "rekey_by_word": REKEY_BY_WORD_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_by_partition": WORD_COUNT_BY_PARTITION_SQL,
    "distinct_words": DISTINCT_WORDS_SQL,
    "count_changelog": COUNT_CHANGELOG_SQL,
    "trace_words": TRACE_WORDS_SQL,
    "trace_updates": TRACE_UPDATES_SQL,
    "encode_count_updates": ENCODE_COUNT_UPDATES_SQL,
    "records_per_key": RECORDS_PER_KEY_SQL,
    "null_value_records": NULL_VALUE_RECORDS_SQL,
    "malformed_text_records": MALFORMED_TEXT_RECORDS_SQL,
    "quarantine_text_log": QUARANTINE_TEXT_LOG_SQL,
    "repeated_deliveries": REPEATED_DELIVERIES_SQL,
    "producer_retry_records": PRODUCER_RETRY_RECORDS_SQL,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES_SQL,
    "late_records": LATE_RECORDS_SQL,
    "latest_committed_offsets": LATEST_COMMITTED_OFFSETS_SQL,
    "offset_commit_rewinds": OFFSET_COMMIT_REWINDS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "records_to_replay": RECORDS_TO_REPLAY_SQL,
    "consumer_group_summary": CONSUMER_GROUP_SUMMARY_SQL,
    "processing_delays": PROCESSING_DELAYS_SQL,
    "broken_words": BROKEN_WORDS_SQL,
    "likely_misspellings": LIKELY_MISSPELLINGS_SQL,
    "erase_record_keys": ERASE_RECORD_KEYS_SQL,
    "repair_published_counts": REPAIR_PUBLISHED_COUNTS_SQL,
    "restore_text_log": RESTORE_TEXT_LOG_SQL,
    "next_committed_offsets": NEXT_COMMITTED_OFFSETS_SQL,
    "compact_output_log": COMPACT_OUTPUT_LOG_SQL,
    "decode_output_log": DECODE_OUTPUT_LOG_SQL,
    "output_log_quarantine": OUTPUT_LOG_QUARANTINE_SQL,
    "changelog_latest_counts": CHANGELOG_LATEST_COUNTS_SQL,
    "changelog_regressions": CHANGELOG_REGRESSIONS_SQL,
    "store_changelog_reconcile": STORE_CHANGELOG_RECONCILE_SQL,
    "merge_counts_into_store": MERGE_COUNTS_INTO_STORE_SQL,
    "rebuild_count_store": REBUILD_COUNT_STORE_SQL,
    "resume_counts_from_store": RESUME_COUNTS_FROM_STORE_SQL,
    "resume_update_rows": RESUME_UPDATE_ROWS_SQL,
    "prefix_stream": ENCODE_PREFIXED_RECORDS_SQL,
    "split_stream": ENCODE_SPLIT_RECORDS_SQL,
    "word_count_stream": WORD_TOTALS_SQL,
    "read_count_state": WORD_COUNT_SQL,
    "traced_word_count_stream": TRACED_WORD_TOTALS_SQL,
    "changelog_stream_to_table": LATEST_WORD_COUNTS_SQL,
    "null_value_stream": NULL_VALUE_RECORDS_SQL,
}
