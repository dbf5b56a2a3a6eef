"""DuckDB reference queries for the site and session jobs."""

from reqsift.plans.shared_sql import (
    HAS_SESSION,
    LATEST_DELIVERIES,
    cleaned_requests_sql,
    entropy,
    ratio,
    signature_flags_sql,
    site_signature_flags_sql,
)

_HITS = f"""(
    SELECT *, coalesce(regexp_matches(url, regex), false) AS in_url,
        coalesce(regexp_matches(content, regex), false) AS in_content
    FROM {LATEST_DELIVERIES}, site_signatures WHERE in_url OR in_content)"""
_REQUESTS = cleaned_requests_sql(
    LATEST_DELIVERIES,
    "request_id, captured_at, coalesce(lower(host), 'unknown') AS host",
)

SIGNATURE_HITS = (
    f"SELECT request_id, signature_id, category, in_url, in_content FROM {_HITS}"
)

SIGNATURE_BACKTEST = f"""
WITH attacks AS (SELECT count(*) FROM {LATEST_DELIVERIES} WHERE classification = 1)
SELECT signature_id, count(*) FILTER (classification = 0) AS normal_hits,
    count(*) FILTER (classification = 1) AS attack_hits,
    {ratio("attack_hits", "attack_hits + normal_hits")} AS precision,
    {ratio("attack_hits", "(FROM attacks)")} AS recall,
    count(DISTINCT lower(host)) FILTER (classification = 0) AS harmed_hosts
FROM site_signatures LEFT JOIN {_HITS} USING (signature_id) GROUP BY signature_id"""

DAILY_REPORT = f"""
WITH requests AS (FROM {_REQUESTS} WHERE captured_at IS NOT NULL)
SELECT host, make_timestamp(epoch_us(captured_at))::DATE AS capture_date,
    count(*) AS request_count, count(*) FILTER (v2) AS flagged_count,
    count(*) FILTER (v2 AND requests.label = 1) AS tp,
    count(*) FILTER (v2 AND requests.label = 0) AS fp,
    count(*) FILTER (NOT v2 AND requests.label = 1) AS fn
FROM requests JOIN {signature_flags_sql("requests")} USING (request_id) GROUP BY host, capture_date"""

ENTROPY_BASELINES = f"""
WITH requests AS (SELECT host, label, {entropy("url_path")} AS bits FROM {_REQUESTS}), normal AS (
    SELECT host, count(*) AS normal_rows, list(bits ORDER BY bits) AS sorted,
        95 * (count(*) - 1) AS hundredths
    FROM requests WHERE label = 0 GROUP BY host
), baselines AS (
    SELECT host, normal_rows, sorted[hundredths // 100 + 1] AS low,
        low + (sorted[(hundredths + 99) // 100 + 1] - low) * (hundredths % 100 / 100) AS threshold
    FROM normal)
SELECT host, normal_rows, threshold,
    count(*) FILTER (label = 0 AND bits > threshold) AS normal_above,
    count(*) FILTER (label = 1 AND bits > threshold) AS attack_above
FROM baselines JOIN requests USING (host) GROUP BY host, normal_rows, threshold"""

RISKIEST_SESSIONS = f"""
WITH flagged AS (
    SELECT cookie, count(DISTINCT request_id) AS flagged_count,
        count(DISTINCT lower(host)) AS attacked_hosts,
        list_sort(list(DISTINCT category)) AS categories
    FROM {_HITS} WHERE {HAS_SESSION} GROUP BY cookie)
SELECT (row_number() OVER (ORDER BY flagged_count DESC, cookie))::INT AS position, cookie,
    request_count, flagged_count, attacked_hosts, categories
FROM flagged
JOIN (SELECT cookie, count(*) AS request_count FROM {LATEST_DELIVERIES} GROUP BY cookie)
    USING (cookie)
QUALIFY position <= 100"""

ATTACK_BURSTS = f"""
WITH alerts AS (
    SELECT cookie, captured_at, host,
        epoch_us(captured_at)
            - lag(epoch_us(captured_at)) OVER (PARTITION BY cookie ORDER BY captured_at)
            AS pause
    FROM {site_signature_flags_sql(LATEST_DELIVERIES)}
    WHERE flagged AND {HAS_SESSION} AND captured_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY cookie ORDER BY captured_at) AS burst
    FROM alerts)
SELECT cookie, min(captured_at) AS started_at, max(captured_at) AS ended_at,
    count(*) AS flagged_count, count(DISTINCT lower(host)) AS attacked_hosts
FROM numbered GROUP BY cookie, burst"""

CAMPAIGNS = f"""
WITH RECURSIVE sent AS (
    SELECT DISTINCT * FROM (
        SELECT cookie, unnest([query_string, body]) AS payload
        FROM parsed_requests WHERE label = 1 AND {HAS_SESSION})
    WHERE length(payload) >= 20
), links AS (
    SELECT DISTINCT a.cookie, b.cookie AS other FROM sent a JOIN sent b USING (payload)
), members(cookie, campaign) USING KEY (cookie) AS (
    SELECT DISTINCT cookie, cookie FROM sent
    UNION ALL
    SELECT links.other, min(changed.campaign)
    FROM members AS changed JOIN links USING (cookie)
    JOIN recurring.members AS known ON known.cookie = links.other
    WHERE changed.campaign < known.campaign GROUP BY links.other)
SELECT *, count(*) OVER (PARTITION BY campaign) AS campaign_size FROM members"""
