WITH
-- Every record, numbered in arrival order, with the reason why it is malformed if it is.
decoded AS (
    SELECT *,
        row_number() OVER (ORDER BY received_at, record_id) AS arrival,
        epoch_us(event_ts) // 1000 AS event_ms,
        epoch_us(received_at) // 1000 AS received_ms,
        make_timestamp(epoch_us(received_at))::DATE AS received_on,
        IF(json_valid(try(decode(record_value))), try(decode(record_value)), NULL) AS doc,
        CASE
            WHEN record_key IS NOT NULL AND json_valid(try(decode(record_key))) IS NOT TRUE
                THEN 'malformed_key'
            WHEN record_value IS NOT NULL AND doc IS NULL THEN 'malformed_value'
        END AS fault
    FROM topic_records
),
-- The readable records of the plugin topics, with their release keys.
keyed AS (
    SELECT decoded.*, other_topic, key_root,
        [
            text_at(doc, key_root || '/groupId'),
            text_at(doc, key_root || '/artifactId'),
            text_at(doc, key_root || '/version')
        ] AS fields,
        fields[1] || ':' || fields[2] || ':' || fields[3] AS sync_key
    FROM decoded
    JOIN (
        VALUES ('repo.out', 'meta.out', '/input/input'),
            ('meta.out', 'repo.out', '/input/input/input'),
            ('license.out', NULL, '')
    ) AS plugins(topic, other_topic, key_root) USING (topic)
    WHERE fault IS NULL
),
-- The records of the two paired topics, with what the join does with each.
sides AS (
    SELECT *,
        lag(record_id) OVER earlier AS previous_id,
        CASE
            WHEN min(topic) OVER earlier IS NULL THEN 'stored'
            WHEN min(topic) OVER earlier != max(topic) OVER earlier THEN 'dropped'
            WHEN min(topic) OVER earlier = topic THEN 'replaced'
            ELSE 'joined'
        END AS decision,
        max(event_ms) OVER (ORDER BY arrival) - 3600001 AS watermark_ms,
        max(event_ms) OVER (ORDER BY arrival ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            AS high_ms
    FROM keyed
    WHERE other_topic IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY sync_key ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
pairs AS (
    SELECT closer.sync_key, opener, closer,
        IF(opener.topic = 'repo.out', opener, closer) AS repo,
        IF(opener.topic = 'meta.out', opener, closer) AS meta
    FROM sides AS closer
    JOIN sides AS opener ON opener.record_id = closer.previous_id
    WHERE closer.decision = 'joined'
),
key_states AS (
    SELECT sync_key,
        bool_or(decision = 'joined') AS join_done,
        IF(join_done, NULL, any_value(topic)) AS stored_topic,
        IF(join_done, NULL, any_value(other_topic)) AS missing_topic,
        IF(join_done, NULL, arg_max(record_id, arrival)) AS stored_record_id
    FROM sides
    GROUP BY sync_key
),
armed AS (
    SELECT * FROM sides WHERE decision IN ('stored', 'replaced')
),
rising AS (
    SELECT * FROM sides WHERE high_ms IS NULL OR event_ms > high_ms
),
-- Every alarm under each of several windows, and the arrival after which it is due.
alarms AS (
    SELECT alarm.*, closer.arrival AS joined_at,
        IF(rising.arrival IS NULL, NULL, greatest(alarm.arrival, rising.arrival)) AS due,
        due IS NOT NULL AND (joined_at IS NULL OR due < joined_at) AS fired
    FROM (
        SELECT record_id, sync_key, other_topic, arrival,
            unnest([180, 900, 3600, 14400, 86400]) AS window_s,
            event_ms + window_s * 1000 AS alarm_ms
        FROM armed
    ) AS alarm
    ASOF LEFT JOIN rising ON alarm.alarm_ms <= rising.watermark_ms
    LEFT JOIN pairs ON pairs.sync_key = alarm.sync_key
),
notices AS (
    SELECT raised.sync_key, alarm_ms, cause, carried
    FROM (
        SELECT DISTINCT sync_key, alarm_ms, due FROM alarms WHERE fired AND window_s = 3600
    ) AS raised
    JOIN sides AS cause ON cause.arrival = due
    ASOF JOIN armed AS carried ON carried.sync_key = raised.sync_key AND due >= carried.arrival
),
dependencies AS (
    SELECT *,
        text_at(element, '/groupId') || ':' || text_at(element, '/artifactId') || ':'
            || text_at(element, '/versionConstraints/0/lowerBound') AS target_key
    FROM (
        SELECT sync_key, unnest(listed) AS element, generate_subscripts(listed, 1) - 1 AS place
        FROM (
            SELECT sync_key,
                json_extract(repo.doc, '$.input.payload.dependencyData.dependencies[*]') AS listed
            FROM pairs
        )
    )
),
positions AS (
    SELECT consumer_group, topic, partition_no,
        arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
    FROM offset_commits
    WHERE next_offset IS NOT NULL
    GROUP BY ALL
),
-- The paired topics' records, and whether the job's own group had read them.
committed AS (
    SELECT sides.*, (record_offset < committed_offset) IS TRUE AS is_read
    FROM sides
    LEFT JOIN (FROM positions WHERE consumer_group = 'hub.repo.out.meta.out.sync')
        USING (topic, partition_no)
),
messages AS (
    SELECT *,
        row_number() OVER (ORDER BY published_at, topic, partition_no, record_offset) AS place,
        epoch_us(published_at) // 1000 AS published_ms,
        IF(json_valid(try(decode(record_value))), try(decode(record_value)), NULL) AS doc,
        string_at(doc, '/key') AS sync_key
    FROM (SELECT DISTINCT * FROM published_records)
),
log_events AS (
    SELECT log_file, line_no,
        epoch_ms(try_strptime(part.logged, '%Y-%m-%d %H:%M:%S,%g')) AS logged_ms,
        trim(part.severity) AS log_level, part.event AS event, part.release AS sync_key,
        part.topic AS topic, TRY_CAST(part.sent AS BIGINT) AS event_ms,
        nullif(TRY_CAST(part.waited AS BIGINT), -1) AS duration_ms, part.error AS error
    FROM (
        SELECT DISTINCT log_file, line_no, regexp_extract(
            line_text,
            '(?s)^\[(.{23})\] \[([^][]*)\] \[[^][]*\] \[[^][]*\] - '
                || '\[(INCOMING|DUPLICATE|DUPLICATE-OVERRIDE|JOIN|DELAY)\] \[(.*)\] '
                || '\[([^][]*)\] \[(-?\d+)i\] \[(-?\d+)\] \[([^][]*)\]$',
            ['logged', 'severity', 'event', 'release', 'topic', 'sent', 'waited', 'error']
        ) AS part
        FROM job_log_lines
    )
    WHERE logged_ms IS NOT NULL AND event_ms IS NOT NULL
        AND TRY_CAST(part.waited AS BIGINT) IS NOT NULL
),
decisions_log(event, record_id, sync_key, alarm_ms, topic, event_ms, duration_ms, error) AS (
    SELECT 'INCOMING', record_id, sync_key, -1, topic, event_ms, -1, 'NONE' FROM sides
    UNION ALL
    SELECT 'DUPLICATE', record_id, sync_key, -1, topic, event_ms, -1, 'JoinAlreadyDoneException'
    FROM sides WHERE decision = 'dropped'
    UNION ALL
    SELECT IF(s.decision = 'joined', 'JOIN', 'DUPLICATE-OVERRIDE'), s.record_id, s.sync_key, -1,
        IF(s.decision = 'joined', 'BOTH', s.topic), s.event_ms, s.received_ms - held.received_ms,
        'NONE'
    FROM sides AS s JOIN sides AS held ON held.record_id = s.previous_id
    WHERE s.decision != 'dropped'
    UNION ALL
    SELECT 'DELAY', cause.record_id, sync_key, alarm_ms, carried.topic, carried.event_ms,
        cause.received_ms - carried.received_ms, 'NONE'
    FROM notices
)
