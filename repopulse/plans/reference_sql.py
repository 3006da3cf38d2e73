"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the landed tables registered as views under their own
names and returns the same rows as the Spark job of the same name. The tests
run both and compare them. Timestamps are returned as naive UTC values, the
form a UTC Spark session returns.

The loaded-table CTEs state the run-by-run load rule in closed form. A run's
start value is the running maximum of earlier runs' valid cursors (or the
initial cursor). A row is kept when it is valid, at or after its run's start
value, and the first landing of its (repository, key, cursor). The tests also
check this rule against a row-by-row replay.
"""

from __future__ import annotations

#: Initial cursor for repositories that have loaded nothing yet.
INITIAL_CURSOR = "TIMESTAMPTZ '2021-10-01 00:00:00+00'"


def _event_load_ctes(prefix: str, source: str, key: str, cursor: str, payload: str) -> str:
    """CTEs ``{prefix}_rows`` (all landed rows with outcome) and ``{prefix}_kept``."""
    return f"""
{prefix}_landed AS (
  SELECT *, {key} AS _key, {cursor} AS _cursor FROM {source}
),
{prefix}_runs AS (
  SELECT repo_id, load_id, max(_cursor) AS run_max
  FROM {prefix}_landed WHERE _key IS NOT NULL AND _cursor IS NOT NULL
  GROUP BY repo_id, load_id
),
{prefix}_starts AS (
  SELECT repo_id, load_id,
         greatest({INITIAL_CURSOR}, coalesce(max(run_max) OVER (
           PARTITION BY repo_id ORDER BY load_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {INITIAL_CURSOR})) AS start_value
  FROM {prefix}_runs
),
{prefix}_rows AS (
  SELECT l.*, s.start_value,
         CASE WHEN l._key IS NULL THEN 'null_key'
              WHEN l._cursor IS NULL THEN 'null_cursor'
              WHEN l._cursor < s.start_value THEN 'late' END AS bad
  FROM {prefix}_landed l LEFT JOIN {prefix}_starts s USING (repo_id, load_id)
),
{prefix}_ann AS (
  SELECT *,
         CASE WHEN bad IS NULL THEN row_number() OVER (
           PARTITION BY repo_id, _key, _cursor, bad IS NULL ORDER BY load_id, fetched_at) END AS copy_no,
         CASE WHEN bad IS NULL THEN min(load_id) OVER (
           PARTITION BY repo_id, _key, _cursor, bad IS NULL) END AS kept_load_id
  FROM {prefix}_rows
),
{prefix}_cand AS (
  SELECT * FROM {prefix}_ann WHERE bad IS NULL
),
{prefix}_kept AS (
  SELECT {payload}, load_id AS _load_id, _key, _cursor FROM {prefix}_cand WHERE copy_no = 1
)"""


#: Loaded stargazers, forks and commits (CTE text shared by many statements).
LOADED_STARS_CTES = _event_load_ctes(
    "stars", "stargazer_records", '"user".id', "starred_at",
    'repo_id, starred_at, "user".id AS user_id, "user".login AS user_login, '
    '"user".avatar_url AS user_avatar_url, "user".html_url AS user_html_url',
)
LOADED_FORKS_CTES = _event_load_ctes(
    "forks", "fork_records", "id", "created_at",
    "id, repo_id, full_name, created_at, owner.id AS owner__id, owner.login AS owner__login, "
    "owner.type AS owner__type, license.key AS license__key, license.name AS license__name, "
    "CAST(mirror_url AS VARCHAR) AS mirror_url",
)
LOADED_COMMITS_CTES = _event_load_ctes(
    "commits", "commit_records", "sha", "\"commit\".author.date",
    'sha, repo_id, "commit".author.date AS author_date, "commit".author.name AS author_name, '
    '"commit".author.email AS author_email, "commit".message AS message, '
    '"commit".committer.date AS committer_date, "commit".committer.name AS committer_name, '
    'html_url, author.login AS login, author.id AS author_id',
)

CURRENT_CONTRIBUTORS_CTE = """
contrib_current AS (
  SELECT c.* FROM contributor_fetches c
  JOIN (SELECT repo_id, max(fetched_at) AS fetched_at FROM contributor_fetches GROUP BY repo_id) m
    USING (repo_id, fetched_at)
)"""

CURRENT_WEEKS_CTE = """
weeks_current AS (
  SELECT w.*, strftime(to_timestamp(w.week) AT TIME ZONE 'UTC', '%Y-%m-%d') AS week_start,
         w.repo_id::VARCHAR || '/' || epoch_us(w.fetched_at)::VARCHAR || '/' || w.week::VARCHAR AS row_key
  FROM commit_week_fetches w
  JOIN (SELECT repo_id, max(fetched_at) AS fetched_at FROM commit_week_fetches GROUP BY repo_id) m
    USING (repo_id, fetched_at)
),
week_days AS (
  SELECT repo_id, week_start, row_key, (u.i - 1)::BIGINT AS day_index, days[u.i] AS commits
  FROM weeks_current, LATERAL (SELECT unnest(range(1, len(days) + 1)) AS i) u
  WHERE days IS NOT NULL
)"""


def utc(col: str, alias: str | None = None) -> str:
    """A TIMESTAMPTZ column as naive UTC."""
    return f"({col} AT TIME ZONE 'UTC') AS {alias or col}"


LOAD_STARGAZERS_SQL = f"""
WITH {LOADED_STARS_CTES}
SELECT repo_id, {utc('starred_at')}, user_id, user_login, user_avatar_url, user_html_url, _load_id
FROM stars_kept
"""

LOAD_FORKS_SQL = f"""
WITH {LOADED_FORKS_CTES}
SELECT id, repo_id, full_name, {utc('created_at')}, owner__id, owner__login, owner__type,
       license__key, license__name, mirror_url, _load_id
FROM forks_kept
"""

LOAD_COMMITS_SQL = f"""
WITH {LOADED_COMMITS_CTES}
SELECT sha, repo_id, {utc('author_date')}, author_name, author_email, message, {utc('committer_date')},
       committer_name, html_url, login, author_id, _load_id
FROM commits_kept
"""

LOAD_CONTRIBUTORS_SQL = f"""
WITH {CURRENT_CONTRIBUTORS_CTE}
SELECT repo_id, id, login, avatar_url, html_url, type, contributions, load_id AS _load_id
FROM contrib_current
"""

STG_STARGAZERS_SQL = f"""
WITH {LOADED_STARS_CTES}
SELECT repo_id, {utc('starred_at')}, user_id, user_login, user_html_url FROM stars_kept
"""

STG_FORKS_SQL = f"""
WITH {LOADED_FORKS_CTES}
SELECT id AS fork_id, repo_id, owner__login AS owner_login, owner__id AS owner_id, {utc('created_at')}
FROM forks_kept
"""

STG_COMMITS_SQL = f"""
WITH {LOADED_COMMITS_CTES}
SELECT repo_id, author_id, author_name, author_email, login, {utc('committer_date')} FROM commits_kept
"""

STG_CONTRIBUTORS_SQL = f"""
WITH {CURRENT_CONTRIBUTORS_CTE}
SELECT repo_id, id AS contributor_id, login AS name, avatar_url, html_url AS github_link,
       contributions AS number_contributions
FROM contrib_current
"""


def _growth_sql(ctes: str, kept: str, ts: str, counted: str, prefix: str, monthly: bool) -> str:
    month_col = (
        f", strftime({ts} AT TIME ZONE 'UTC', '%Y-%m') AS {prefix}_year_month" if monthly else ""
    )
    group_month = f", {prefix}_year_month" if monthly else ""
    order = f"{prefix}_year_month" if monthly else f"{prefix}_year"
    return f"""
WITH {ctes},
per_period AS (
  SELECT repo_id, year({ts} AT TIME ZONE 'UTC')::BIGINT AS {prefix}_year{month_col},
         count({counted})::BIGINT AS total_{prefix}s
  FROM {kept}
  GROUP BY repo_id, {prefix}_year{group_month}
)
SELECT repo_id, {prefix}_year{group_month}, total_{prefix}s,
       sum(total_{prefix}s) OVER (PARTITION BY repo_id ORDER BY {order}
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_{prefix}s
FROM per_period
ORDER BY repo_id, {order}
"""


FCT_STAR_GROWTH_MONTHLY_SQL = _growth_sql(LOADED_STARS_CTES, "stars_kept", "starred_at", "user_id", "star", True)
FCT_STAR_GROWTH_YEARLY_SQL = _growth_sql(LOADED_STARS_CTES, "stars_kept", "starred_at", "user_id", "star", False)
FCT_FORK_GROWTH_MONTHLY_SQL = _growth_sql(LOADED_FORKS_CTES, "forks_kept", "created_at", "owner__id", "fork", True)
FCT_FORK_GROWTH_YEARLY_SQL = _growth_sql(LOADED_FORKS_CTES, "forks_kept", "created_at", "owner__id", "fork", False)

FCT_COMMIT_TREND_SQL = f"""
WITH {CURRENT_WEEKS_CTE}
SELECT repo_id, week_start, total AS weekly_commits,
       sum(total) OVER (PARTITION BY repo_id ORDER BY week_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_commits
FROM weeks_current ORDER BY repo_id, week_start
"""

FCT_COMMIT_ACTIVITY_DAILY_SQL = f"""
WITH {CURRENT_WEEKS_CTE}
SELECT repo_id, week_start, day_index,
       CASE day_index WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
         WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
       commits
FROM week_days WHERE commits > 0
ORDER BY repo_id, week_start DESC, day_index
"""

FCT_CONTRIBUTOR_ACTIVITY_SQL = f"""
WITH {CURRENT_CONTRIBUTORS_CTE}
SELECT repo_id, id AS contributor_id, login AS name, html_url AS github_link, contributions AS number_contributions
FROM contrib_current ORDER BY repo_id, contributions DESC NULLS LAST, id
"""


#: Reference SQL per job name.
REFERENCE_SQL: dict[str, str] = {
    "load_stargazers": LOAD_STARGAZERS_SQL,
    "load_forks": LOAD_FORKS_SQL,
    "load_commits": LOAD_COMMITS_SQL,
    "load_contributors": LOAD_CONTRIBUTORS_SQL,
    "stg_stargazers": STG_STARGAZERS_SQL,
    "stg_forks": STG_FORKS_SQL,
    "stg_commits": STG_COMMITS_SQL,
    "stg_contributors": STG_CONTRIBUTORS_SQL,
    "fct_star_growth_monthly": FCT_STAR_GROWTH_MONTHLY_SQL,
    "fct_star_growth_yearly": FCT_STAR_GROWTH_YEARLY_SQL,
    "fct_fork_growth_monthly": FCT_FORK_GROWTH_MONTHLY_SQL,
    "fct_fork_growth_yearly": FCT_FORK_GROWTH_YEARLY_SQL,
    "fct_commit_trend": FCT_COMMIT_TREND_SQL,
    "fct_commit_activity_daily": FCT_COMMIT_ACTIVITY_DAILY_SQL,
    "fct_contributor_activity": FCT_CONTRIBUTOR_ACTIVITY_SQL,
}


# ---------------------------------------------------------------- reports

QUALITY_REPORT_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES}, {CURRENT_CONTRIBUTORS_CTE},
{CURRENT_WEEKS_CTE},
checks AS (
  SELECT 'stg_stargazers' AS model, 'user_id' AS "column", 'not_null' AS test,
         count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stars_kept
  UNION ALL SELECT 'stg_stargazers', 'user_id', 'unique', count(DISTINCT user_id) FROM (
    SELECT repo_id, user_id FROM stars_kept WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'stg_stargazers', 'starred_at', 'not_null', count(*) FILTER (WHERE starred_at IS NULL) FROM stars_kept
  UNION ALL SELECT 'stg_commits', 'author_name', 'not_null', count(*) FILTER (WHERE author_name IS NULL) FROM commits_kept
  UNION ALL SELECT 'stg_contributors', 'contributor_id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM contrib_current
  UNION ALL SELECT 'stg_contributors', 'contributor_id', 'unique', count(DISTINCT id) FROM (
    SELECT repo_id, id FROM contrib_current WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'stg_contributors', 'number_contributions', 'not_null',
         count(*) FILTER (WHERE contributions IS NULL) FROM contrib_current
  UNION ALL SELECT 'stg_forks', 'fork_id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM forks_kept
  UNION ALL SELECT 'stg_forks', 'fork_id', 'unique', count(DISTINCT id) FROM (
    SELECT repo_id, id FROM forks_kept WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'fct_contributor_activity', 'contributor_id', 'not_null',
         count(*) FILTER (WHERE id IS NULL) FROM contrib_current
  UNION ALL SELECT 'fct_contributor_activity', 'contributor_id', 'unique', count(DISTINCT id) FROM (
    SELECT repo_id, id FROM contrib_current WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'fct_commit_trend', 'week_start', 'not_null',
         count(*) FILTER (WHERE week_start IS NULL) FROM weeks_current
)
SELECT model, "column", test, failures::BIGINT AS failures FROM checks
"""

CHECK_UNIQUE_SQL = """
SELECT sha, count(*)::BIGINT AS copies, count(DISTINCT load_id)::BIGINT AS runs
FROM commit_records GROUP BY sha HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
WITH n AS (SELECT count(*) AS rows FROM commit_records),
p AS (
  SELECT 'sha' AS "column", count(*) FILTER (WHERE sha IS NULL) AS nulls FROM commit_records
  UNION ALL SELECT 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM commit_records
  UNION ALL SELECT 'html_url', count(*) FILTER (WHERE html_url IS NULL) FROM commit_records
  UNION ALL SELECT 'author', count(*) FILTER (WHERE author IS NULL) FROM commit_records
  UNION ALL SELECT 'author.id', count(*) FILTER (WHERE author.id IS NULL) FROM commit_records
  UNION ALL SELECT 'author.login', count(*) FILTER (WHERE author.login IS NULL) FROM commit_records
  UNION ALL SELECT 'author.type', count(*) FILTER (WHERE author.type IS NULL) FROM commit_records
  UNION ALL SELECT 'commit', count(*) FILTER (WHERE "commit" IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.message', count(*) FILTER (WHERE "commit".message IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.author', count(*) FILTER (WHERE "commit".author IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.author.name', count(*) FILTER (WHERE "commit".author.name IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.author.email', count(*) FILTER (WHERE "commit".author.email IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.author.date', count(*) FILTER (WHERE "commit".author.date IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.committer', count(*) FILTER (WHERE "commit".committer IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.committer.name', count(*) FILTER (WHERE "commit".committer.name IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.committer.email', count(*) FILTER (WHERE "commit".committer.email IS NULL) FROM commit_records
  UNION ALL SELECT 'commit.committer.date', count(*) FILTER (WHERE "commit".committer.date IS NULL) FROM commit_records
  UNION ALL SELECT 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM commit_records
  UNION ALL SELECT 'load_id', count(*) FILTER (WHERE load_id IS NULL) FROM commit_records
)
SELECT "column", nulls::BIGINT AS nulls, rows::BIGINT AS rows FROM p, n
"""

QUARANTINE_BAD_RECORDS_SQL = """
WITH r AS (
  SELECT 'stargazers' AS resource, load_id, repo_id,
         CASE WHEN "user".id IS NULL THEN 'null_key' WHEN starred_at IS NULL THEN 'null_cursor' END AS reason
  FROM stargazer_records
  UNION ALL
  SELECT 'forks', load_id, repo_id,
         CASE WHEN id IS NULL THEN 'null_key' WHEN created_at IS NULL THEN 'null_cursor' END FROM fork_records
  UNION ALL
  SELECT 'commits', load_id, repo_id,
         CASE WHEN sha IS NULL THEN 'null_key' WHEN "commit".author.date IS NULL THEN 'null_cursor' END
  FROM commit_records
)
SELECT resource, load_id, repo_id, reason, count(*)::BIGINT AS rows FROM r WHERE reason IS NOT NULL
GROUP BY ALL
"""

LOST_LATE_RECORDS_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES},
late AS (
  SELECT 'stargazers' AS resource, repo_id, _key::VARCHAR AS record_key, _cursor, load_id, start_value
  FROM stars_rows r WHERE bad = 'late'
    AND NOT EXISTS (SELECT 1 FROM stars_kept k WHERE k.repo_id = r.repo_id AND k._key = r._key AND k._cursor = r._cursor)
  UNION ALL
  SELECT 'forks', repo_id, _key::VARCHAR, _cursor, load_id, start_value
  FROM forks_rows r WHERE bad = 'late'
    AND NOT EXISTS (SELECT 1 FROM forks_kept k WHERE k.repo_id = r.repo_id AND k._key = r._key AND k._cursor = r._cursor)
  UNION ALL
  SELECT 'commits', repo_id, _key::VARCHAR, _cursor, load_id, start_value
  FROM commits_rows r WHERE bad = 'late'
    AND NOT EXISTS (SELECT 1 FROM commits_kept k WHERE k.repo_id = r.repo_id AND k._key = r._key AND k._cursor = r._cursor)
)
SELECT resource, repo_id, record_key, (_cursor AT TIME ZONE 'UTC') AS cursor,
       min(load_id) AS first_load_id, (arg_min(start_value, load_id) AT TIME ZONE 'UTC') AS start_value
FROM late GROUP BY resource, repo_id, record_key, _cursor
"""

RESTAR_REPORT_SQL = f"""
WITH {LOADED_STARS_CTES}
SELECT repo_id, user_id, count(*)::BIGINT AS stars,
       (min(starred_at) AT TIME ZONE 'UTC') AS first_starred_at, (max(starred_at) AT TIME ZONE 'UTC') AS last_starred_at
FROM stars_kept GROUP BY repo_id, user_id HAVING count(*) > 1
"""

CURSOR_STATE_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES},
c AS (
  SELECT 'stargazers' AS resource, repo_id, coalesce(max(_cursor) FILTER (WHERE copy_no = 1), {INITIAL_CURSOR}) AS cursor,
         count(*) FILTER (WHERE copy_no = 1) AS loaded_rows
  FROM stars_ann WHERE _key IS NOT NULL AND _cursor IS NOT NULL GROUP BY repo_id
  UNION ALL
  SELECT 'forks', repo_id, coalesce(max(_cursor) FILTER (WHERE copy_no = 1), {INITIAL_CURSOR}),
         count(*) FILTER (WHERE copy_no = 1)
  FROM forks_ann WHERE _key IS NOT NULL AND _cursor IS NOT NULL GROUP BY repo_id
  UNION ALL
  SELECT 'commits', repo_id, coalesce(max(_cursor) FILTER (WHERE copy_no = 1), {INITIAL_CURSOR}),
         count(*) FILTER (WHERE copy_no = 1)
  FROM commits_ann WHERE _key IS NOT NULL AND _cursor IS NOT NULL GROUP BY repo_id
)
SELECT resource, repo_id, (cursor AT TIME ZONE 'UTC') AS cursor, loaded_rows::BIGINT AS loaded_rows FROM c
"""

BOUNDARY_DEDUP_SQL = f"""
WITH {LOADED_STARS_CTES}
SELECT load_id, repo_id, _key AS user_id, (_cursor AT TIME ZONE 'UTC') AS starred_at, count(*)::BIGINT AS copies
FROM stars_cand WHERE _cursor = start_value AND kept_load_id < load_id
GROUP BY load_id, repo_id, _key, _cursor
"""

FULL_BACKFILL_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES},
full_rows AS (
  SELECT 'stargazers' AS resource, repo_id, count(DISTINCT ("user".id, starred_at)) AS rows
  FROM stargazer_records WHERE "user".id IS NOT NULL AND starred_at >= {INITIAL_CURSOR} GROUP BY repo_id
  UNION ALL
  SELECT 'forks', repo_id, count(DISTINCT (id, created_at)) FROM fork_records
  WHERE id IS NOT NULL AND created_at >= {INITIAL_CURSOR} GROUP BY repo_id
  UNION ALL
  SELECT 'commits', repo_id, count(DISTINCT (sha, "commit".author.date)) FROM commit_records
  WHERE sha IS NOT NULL AND "commit".author.date >= {INITIAL_CURSOR} GROUP BY repo_id
),
kept AS (
  SELECT 'stargazers' AS resource, repo_id, count(*) AS kept FROM stars_kept GROUP BY repo_id
  UNION ALL SELECT 'forks', repo_id, count(*) FROM forks_kept GROUP BY repo_id
  UNION ALL SELECT 'commits', repo_id, count(*) FROM commits_kept GROUP BY repo_id
)
SELECT f.resource, f.repo_id, f.rows::BIGINT AS rows, (f.rows - coalesce(k.kept, 0))::BIGINT AS recovered
FROM full_rows f LEFT JOIN kept k USING (resource, repo_id)
"""

LOAD_ALL_RESOURCES_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES},
ev AS (
  SELECT 'stargazers' AS resource, r.load_id, r.bad, r.copy_no
  FROM stars_ann r
  UNION ALL
  SELECT 'forks', r.load_id, r.bad, r.copy_no
  FROM forks_ann r
  UNION ALL
  SELECT 'commits', r.load_id, r.bad, r.copy_no
  FROM commits_ann r
)
SELECT load_id, resource, count(*)::BIGINT AS landed, count(*) FILTER (WHERE copy_no = 1)::BIGINT AS kept,
       count(*) FILTER (WHERE bad IN ('null_key', 'null_cursor'))::BIGINT AS rejected,
       count(*) FILTER (WHERE bad = 'late')::BIGINT AS late
FROM ev GROUP BY load_id, resource
UNION ALL
SELECT load_id, 'contributors', count(*), count(*), 0, 0 FROM contributor_fetches GROUP BY load_id
UNION ALL
SELECT load_id, 'commit_activity', count(*), count(*), 0, 0 FROM commit_week_fetches GROUP BY load_id
UNION ALL
SELECT load_id, 'repo_overview', count(*), count(*), 0, 0 FROM repo_snapshots GROUP BY load_id
"""

INCREMENTAL_FILTER_SQL = f"""
SELECT sha, repo_id, ("commit".author.date AT TIME ZONE 'UTC') AS author_date, load_id
FROM commit_records WHERE "commit".author.date >= {INITIAL_CURSOR}
"""

FLATTEN_STRUCTS_SQL = """
SELECT sha, repo_id, html_url, author.id AS author__id, author.login AS author__login, author.type AS author__type,
       "commit".message AS commit__message, "commit".author.name AS commit__author__name,
       "commit".author.email AS commit__author__email, ("commit".author.date AT TIME ZONE 'UTC') AS commit__author__date,
       "commit".committer.name AS commit__committer__name, "commit".committer.email AS commit__committer__email,
       ("commit".committer.date AT TIME ZONE 'UTC') AS commit__committer__date,
       (fetched_at AT TIME ZONE 'UTC') AS fetched_at, load_id
FROM commit_records
"""

UNNEST_CHILD_TABLE_SQL = """
SELECT repo_id, (fetched_at AT TIME ZONE 'UTC') AS fetched_at, week, (u.i - 1)::BIGINT AS _list_idx, days[u.i] AS value
FROM commit_week_fetches, LATERAL (SELECT unnest(range(1, len(days) + 1)) AS i) u
WHERE days IS NOT NULL
"""

LOAD_REPO_OVERVIEW_SQL = """
WITH ranked AS (
  SELECT repo_id, fetched_at, coalesce(contributions, 0) AS c,
         row_number() OVER (PARTITION BY repo_id, fetched_at ORDER BY coalesce(contributions, 0) DESC) AS rn
  FROM contributor_fetches
),
list_totals AS (SELECT repo_id, fetched_at, sum(c) AS total FROM ranked WHERE rn <= 100 GROUP BY ALL),
matched AS (
  SELECT s.*, (SELECT arg_max(l.total, l.fetched_at) FROM list_totals l
               WHERE l.repo_id = s.repo_id AND l.fetched_at <= s.fetched_at) AS total
  FROM repo_snapshots s
)
SELECT repo_id, (date_trunc('second', fetched_at) AT TIME ZONE 'UTC') AS snapshot_date,
       coalesce(stargazers_count, 0) AS stars, coalesce(forks_count, 0) AS forks,
       coalesce(watchers_count, 0) AS watchers, coalesce(open_issues_count, 0) AS open_issues,
       coalesce(size, 0) AS size_kb, coalesce(total, 0)::BIGINT AS total_commits
FROM matched
"""


REFERENCE_SQL.update({
    "quality_report": QUALITY_REPORT_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "lost_late_records": LOST_LATE_RECORDS_SQL,
    "restar_report": RESTAR_REPORT_SQL,
    "cursor_state": CURSOR_STATE_SQL,
    "boundary_dedup": BOUNDARY_DEDUP_SQL,
    "full_backfill": FULL_BACKFILL_SQL,
    "load_all_resources": LOAD_ALL_RESOURCES_SQL,
    "incremental_filter": INCREMENTAL_FILTER_SQL,
    "flatten_structs": FLATTEN_STRUCTS_SQL,
    "unnest_child_table": UNNEST_CHILD_TABLE_SQL,
    "load_repo_overview": LOAD_REPO_OVERVIEW_SQL,
})


# ---------------------------------------------------------------- pages and storage

GOOD_FORK_RECORDS_CTE = """
fork_pages AS (
  SELECT page_id, body FROM landed_pages
  WHERE resource = 'forks' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
fork_items AS (
  SELECT page_id, i AS record_index, json_extract(body, '$[' || i || ']') AS rec
  FROM (SELECT page_id, body, unnest(range(json_array_length(body)::BIGINT)) AS i FROM fork_pages)
),
fork_recs AS (SELECT * FROM fork_items WHERE json_type(rec) = 'OBJECT')"""

SCAN_SKIP_BAD_PAGES_SQL = r"""
WITH p AS (
  SELECT page_id, resource, status, body,
         coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY',
                  false) AS is_array,
         coalesce(status = 200 AND resource = 'repository' AND json_valid(body)
                  AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                  AND json_extract(CASE WHEN json_valid(body) THEN body END, '$.message') IS NULL, false) AS repo_object
  FROM landed_pages
)
SELECT page_id, resource, status,
       CASE WHEN is_array AND json_array_length(CASE WHEN is_array THEN body END) > 0 THEN 'records'
            WHEN is_array THEN 'empty' WHEN repo_object THEN 'records' ELSE 'rejected' END AS outcome,
       (CASE WHEN is_array THEN json_array_length(CASE WHEN is_array THEN body END)
             WHEN repo_object THEN 1 ELSE 0 END)::BIGINT AS records
FROM p
"""

SCAN_JSON_PAGES_SQL = f"""
WITH {GOOD_FORK_RECORDS_CTE}
SELECT page_id, record_index::BIGINT AS record_index,
       TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
       (TRY_CAST(json_extract_string(rec, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       TRY_CAST(json_extract_string(rec, '$.owner.id') AS BIGINT) AS owner_id,
       json_extract_string(rec, '$.owner.login') AS owner_login,
       json_extract_string(rec, '$.license.key') AS license_key,
       CASE WHEN json_type(rec, '$.size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(rec, '$.size') AS BIGINT) END AS size
FROM fork_recs
"""

COLUMN_TYPE_HINTS_SQL = f"""
WITH {GOOD_FORK_RECORDS_CTE}
SELECT page_id, record_index::BIGINT AS record_index,
       TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(rec, '$.license') = 'VARCHAR' THEN json_extract_string(rec, '$.license') END AS license,
       CASE WHEN json_type(rec, '$.license') = 'OBJECT' THEN json_extract_string(rec, '$.license.key') END AS license__key,
       CASE WHEN json_type(rec, '$.mirror_url') = 'VARCHAR' THEN json_extract_string(rec, '$.mirror_url') END AS mirror_url
FROM fork_recs
"""

SCHEMA_EVOLUTION_SQL = f"""
WITH {GOOD_FORK_RECORDS_CTE}
SELECT page_id, record_index::BIGINT AS record_index,
       TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(rec, '$.size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(rec, '$.size') AS BIGINT) END AS size,
       CASE WHEN json_type(rec, '$.size') = 'VARCHAR' THEN json_extract_string(rec, '$.size') END AS size__v_text,
       CASE WHEN json_type(rec, '$.archived') = 'BOOLEAN'
            THEN json_extract_string(rec, '$.archived') = 'true' END AS archived,
       CASE WHEN json_type(rec, '$.visibility') = 'VARCHAR' THEN json_extract_string(rec, '$.visibility') END AS visibility
FROM fork_recs
"""

SINK_PARTITIONED_COMMITS_SQL = f"""
WITH {LOADED_COMMITS_CTES}
SELECT strftime(committer_date AT TIME ZONE 'UTC', '%Y-%m') AS commit_month, count(*)::BIGINT AS rows,
       (min(committer_date) AT TIME ZONE 'UTC') AS first_committed, (max(committer_date) AT TIME ZONE 'UTC') AS last_committed
FROM commits_kept GROUP BY 1
"""

PRUNED_INCREMENTAL_SCAN_SQL = f"""
WITH {LOADED_COMMITS_CTES}
SELECT sha, repo_id, (committer_date AT TIME ZONE 'UTC') AS committer_date
FROM commits_kept WHERE committer_date >= {INITIAL_CURSOR}
"""

SINK_CLUSTERED_STARGAZERS_SQL = f"""
WITH {LOADED_STARS_CTES}
SELECT repo_id, user_id, (starred_at AT TIME ZONE 'UTC') AS starred_at FROM stars_kept
"""

# ---------------------------------------------------------------- commit analytics

DISTINCT_COMMITS_CTE = """
first_landing AS (
  SELECT *, row_number() OVER (PARTITION BY sha ORDER BY load_id, fetched_at) AS landing_no FROM commit_records
),
dc AS (
  SELECT sha, repo_id, author.id AS author_id, author.type AS author_type, author IS NULL AS no_account,
         "commit".author.name AS author_name, "commit".author.email AS author_email, "commit".message AS message,
         "commit".author.date AT TIME ZONE 'UTC' AS author_date,
         "commit".committer.date AT TIME ZONE 'UTC' AS committer_date
  FROM first_landing WHERE landing_no = 1
)"""

DEDUPE_COMMITS_BY_SHA_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
n AS (SELECT sha, (min(fetched_at) AT TIME ZONE 'UTC') AS first_fetched_at, count(*)::BIGINT AS landings
      FROM commit_records GROUP BY sha)
SELECT sha, repo_id, author_id, author_date, committer_date, first_fetched_at, landings FROM dc JOIN n USING (sha)
"""

WEEKLY_ACTIVE_CONTRIBUTORS_SQL = f"""
WITH {DISTINCT_COMMITS_CTE}
SELECT repo_id, strftime(CAST(committer_date AS DATE) - CAST(dayofweek(committer_date) AS INTEGER), '%Y-%m-%d') AS week_start,
       count(*)::BIGINT AS commits,
       count(DISTINCT CASE WHEN author_id IS NOT NULL THEN 'id:' || author_id::VARCHAR
                           WHEN author_email IS NOT NULL THEN 'email:' || lower(trim(author_email)) END)::BIGINT AS active_authors
FROM dc GROUP BY 1, 2
"""

COMMITS_PER_AUTHOR_MONTHLY_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
k AS (
  SELECT repo_id, CASE WHEN author_id IS NOT NULL THEN 'id:' || author_id::VARCHAR
                       WHEN author_email IS NOT NULL THEN 'email:' || lower(trim(author_email)) END AS author_key,
         strftime(committer_date, '%Y-%m') AS commit_month
  FROM dc
)
SELECT repo_id, author_key, commit_month, count(*)::BIGINT AS commits FROM k WHERE author_key IS NOT NULL GROUP BY ALL
"""

COMMIT_HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH {DISTINCT_COMMITS_CTE}
SELECT repo_id, dayofweek(author_date)::BIGINT AS day_index, hour(author_date)::BIGINT AS hour, count(*)::BIGINT AS commits
FROM dc WHERE author_date IS NOT NULL GROUP BY ALL
"""

BOT_COMMIT_SHARE_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
b AS (
  SELECT repo_id, strftime(committer_date, '%Y-%m') AS commit_month,
         coalesce(author_type = 'Bot', false)
           OR (no_account AND coalesce(ends_with(lower(trim(author_name)), '[bot]'), false)) AS is_bot
  FROM dc
)
SELECT repo_id, commit_month, count(*)::BIGINT AS commits, count(*) FILTER (WHERE is_bot)::BIGINT AS bot_commits,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS bot_share
FROM b GROUP BY ALL
"""

CONVENTIONAL_COMMIT_TYPES_SQL = rf"""
WITH {DISTINCT_COMMITS_CTE},
l AS (SELECT repo_id, committer_date, regexp_replace(split_part(message, chr(10), 1), '^\s+', '') AS line FROM dc),
t AS (
  SELECT repo_id, strftime(committer_date, '%Y-%m') AS commit_month,
         CASE WHEN starts_with(line, 'Merge ') THEN 'merge'
              WHEN lower(regexp_extract(line, '^([A-Za-z]+)(\([^)]*\))?!?:', 1)) IN
                   ('feat', 'fix', 'docs', 'chore', 'refactor', 'test', 'ci', 'perf', 'build', 'style', 'revert')
                THEN lower(regexp_extract(line, '^([A-Za-z]+)(\([^)]*\))?!?:', 1))
              ELSE 'other' END AS commit_type
  FROM l
)
SELECT repo_id, commit_month, commit_type, count(*)::BIGINT AS commits FROM t GROUP BY ALL
"""

UNLINKED_COMMIT_AUTHORS_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
e AS (SELECT *, lower(trim(author_email)) AS email FROM dc WHERE author_email IS NOT NULL),
u AS (
  SELECT email, count(*)::BIGINT AS commits, count(DISTINCT repo_id)::BIGINT AS repos,
         min(author_date) AS first_seen, max(author_date) AS last_seen
  FROM e WHERE no_account GROUP BY email
),
p AS (SELECT email, author_id, count(*) AS n FROM e WHERE NOT no_account AND author_id IS NOT NULL GROUP BY ALL),
best AS (
  SELECT email, author_id FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY n DESC, author_id) AS rn FROM p) WHERE rn = 1
)
SELECT u.email, commits, repos, first_seen, last_seen, best.author_id AS matched_author_id
FROM u LEFT JOIN best USING (email)
"""

CONTRIBUTOR_COHORTS_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
a AS (
  SELECT DISTINCT repo_id, author_id, date_trunc('month', committer_date)::DATE AS m
  FROM dc WHERE author_id IS NOT NULL AND committer_date IS NOT NULL
),
f AS (SELECT repo_id, author_id, min(m) AS cohort FROM a GROUP BY ALL),
s AS (SELECT repo_id, cohort, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT a.repo_id, strftime(f.cohort, '%Y-%m') AS cohort_month, datediff('month', f.cohort, a.m)::BIGINT AS months_since,
       count(*)::BIGINT AS active_authors, any_value(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN f USING (repo_id, author_id) JOIN s ON s.repo_id = a.repo_id AND s.cohort = f.cohort
GROUP BY a.repo_id, f.cohort, a.m
"""

COMMIT_BURSTS_SESSIONS_SQL = f"""
WITH {DISTINCT_COMMITS_CTE},
e AS (
  SELECT repo_id, author_id, author_date AS t,
         lag(author_date) OVER (PARTITION BY repo_id, author_id ORDER BY author_date) AS prev
  FROM dc WHERE author_id IS NOT NULL AND author_date IS NOT NULL
),
s AS (SELECT *, CASE WHEN prev IS NULL OR t - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS st FROM e),
g AS (
  SELECT *, sum(st) OVER (PARTITION BY repo_id, author_id ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT repo_id, author_id, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS commits
FROM g GROUP BY repo_id, author_id, sid
"""

RECONCILE_WEEKLY_COMMITS_SQL = f"""
WITH {CURRENT_WEEKS_CTE}, {DISTINCT_COMMITS_CTE},
m AS (
  SELECT w.repo_id, w.week, w.week_start, w.total, count(DISTINCT d.sha) AS counted
  FROM weeks_current w LEFT JOIN dc d
    ON d.repo_id = w.repo_id AND epoch_us(d.author_date) >= w.week * 1000000
   AND epoch_us(d.author_date) < (w.week + 604800) * 1000000
  GROUP BY w.repo_id, w.week, w.week_start, w.total
)
SELECT repo_id, week_start, total AS stats_total, counted::BIGINT AS counted, (total - counted)::BIGINT AS difference FROM m
"""

# ---------------------------------------------------------------- repository analytics

DISTINCT_STARS_CTE = """
ds AS (
  SELECT DISTINCT repo_id, "user".id AS user_id, starred_at AT TIME ZONE 'UTC' AS starred_at
  FROM stargazer_records WHERE "user".id IS NOT NULL AND starred_at IS NOT NULL
)"""

DISTINCT_FORKS_CTE = """
df AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, load_id DESC) AS rn FROM fork_records
  ) WHERE rn = 1
)"""

REPO_OVERVIEW_HISTORY_SQL = """
SELECT repo_id, (fetched_at AT TIME ZONE 'UTC') AS fetched_at, full_name,
       stargazers_count AS stars, forks_count AS forks,
       stargazers_count - lag(stargazers_count) OVER w AS stars_delta,
       forks_count - lag(forks_count) OVER w AS forks_delta
FROM repo_snapshots WINDOW w AS (PARTITION BY repo_id ORDER BY fetched_at)
"""

REPO_RENAME_HISTORY_SQL = """
WITH s AS (
  SELECT repo_id, full_name, fetched_at,
         row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at)
         - row_number() OVER (PARTITION BY repo_id, full_name ORDER BY fetched_at) AS island
  FROM repo_snapshots
)
SELECT repo_id, full_name, (min(fetched_at) AT TIME ZONE 'UTC') AS first_seen,
       (max(fetched_at) AT TIME ZONE 'UTC') AS last_seen, count(*)::BIGINT AS snapshots
FROM s GROUP BY repo_id, full_name, island
"""

RECONCILE_STAR_COUNTERS_SQL = """
WITH l AS (
  SELECT repo_id, arg_max_null(stargazers_count, fetched_at) AS counter, max(fetched_at) AS snapshot_at
  FROM repo_snapshots GROUP BY repo_id
),
c AS (
  SELECT l.repo_id, count(DISTINCT s."user".id) AS counted
  FROM l JOIN stargazer_records s ON s.repo_id = l.repo_id
  WHERE s."user".id IS NOT NULL AND s.starred_at IS NOT NULL AND s.starred_at <= l.snapshot_at
  GROUP BY l.repo_id
)
SELECT l.repo_id, (snapshot_at AT TIME ZONE 'UTC') AS snapshot_at, counter, coalesce(counted, 0)::BIGINT AS counted,
       (counter - coalesce(counted, 0))::BIGINT AS difference
FROM l LEFT JOIN c USING (repo_id)
"""

STAR_VELOCITY_28D_SQL = f"""
WITH {DISTINCT_STARS_CTE},
pd AS (SELECT repo_id, CAST(starred_at AS DATE) AS day, count(*) AS n FROM ds GROUP BY ALL),
sp AS (SELECT repo_id, min(day) AS d0, max(day) AS d1 FROM pd GROUP BY ALL),
cal AS (SELECT repo_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM sp)
SELECT cal.repo_id, cal.day, coalesce(n, 0)::BIGINT AS stars,
       sum(coalesce(n, 0)) OVER (PARTITION BY cal.repo_id ORDER BY cal.day
         ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)::BIGINT AS stars_28d
FROM cal LEFT JOIN pd USING (repo_id, day)
"""

TOP_GROWING_REPOS_MONTHLY_SQL = f"""
WITH {DISTINCT_STARS_CTE},
pm AS (SELECT strftime(starred_at, '%Y-%m') AS star_month, repo_id, count(*) AS new_stars FROM ds GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY star_month ORDER BY new_stars DESC, repo_id) AS rank FROM pm)
SELECT star_month, rank::BIGINT AS rank, repo_id, new_stars::BIGINT AS new_stars FROM r WHERE rank <= 10
"""

FORECAST_STAR_GROWTH_SQL = f"""
WITH {DISTINCT_STARS_CTE},
pm AS (SELECT repo_id, date_trunc('month', starred_at)::DATE AS m, count(*) AS n FROM ds GROUP BY ALL),
sp AS (SELECT repo_id, min(m) AS m0, max(m) AS m1 FROM pm GROUP BY ALL),
cal AS (SELECT repo_id, m1, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS m FROM sp),
ser AS (
  SELECT cal.repo_id, cal.m1, cal.m, datediff('month', cal.m1, cal.m)::DOUBLE AS x,
         sum(coalesce(n, 0)) OVER (PARTITION BY cal.repo_id ORDER BY cal.m ROWS UNBOUNDED PRECEDING)::DOUBLE AS cum
  FROM cal LEFT JOIN pm USING (repo_id, m)
),
fit AS (
  SELECT repo_id, m1, regr_slope(cum, x) AS b, regr_intercept(cum, x) AS a
  FROM ser WHERE x > -12 GROUP BY repo_id, m1 HAVING count(*) >= 3
)
SELECT repo_id, strftime(m1 + to_months(h::INTEGER), '%Y-%m') AS target_month, (a + b * h)::DOUBLE AS predicted_cumulative
FROM fit, range(1, 4) t(h)
"""

FORK_LICENSE_MIX_SQL = f"""
WITH {DISTINCT_FORKS_CTE}
SELECT repo_id, coalesce(lower(trim(license.key)), 'none') AS license, count(*)::BIGINT AS forks FROM df GROUP BY ALL
"""

FORK_TOPIC_COUNTS_SQL = f"""
WITH {DISTINCT_FORKS_CTE},
t AS (SELECT repo_id, id, lower(trim(unnest(topics))) AS topic FROM df)
SELECT repo_id, topic, count(DISTINCT id)::BIGINT AS forks FROM t WHERE topic IS NOT NULL AND topic <> '' GROUP BY ALL
"""

FORKERS_WHO_STARRED_SQL = f"""
WITH {DISTINCT_FORKS_CTE}, {DISTINCT_STARS_CTE},
o AS (SELECT DISTINCT repo_id, owner.id AS user_id FROM df WHERE owner.id IS NOT NULL),
s AS (SELECT DISTINCT repo_id, user_id FROM ds)
SELECT o.repo_id, count(*)::BIGINT AS forkers, count(s.user_id)::BIGINT AS starred,
       count(s.user_id)::DOUBLE / count(*) AS share
FROM o LEFT JOIN s USING (repo_id, user_id) GROUP BY o.repo_id
"""

CONTRIBUTOR_LEADERBOARD_TOP10_SQL = f"""
WITH {CURRENT_CONTRIBUTORS_CTE},
p AS (
  SELECT repo_id, id, arg_max(login, contributions) AS login, max(contributions) AS contributions
  FROM contrib_current WHERE id IS NOT NULL AND contributions IS NOT NULL GROUP BY repo_id, id
),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, id) AS rank FROM p)
SELECT repo_id, rank::BIGINT AS rank, id AS contributor_id, login, contributions FROM r WHERE rank <= 10
"""

WEEKLY_COMMIT_HISTORY_SQL = """
WITH b AS (
  SELECT repo_id, week, arg_max(total, fetched_at) AS total, max(fetched_at) AS fetched_at
  FROM commit_week_fetches GROUP BY repo_id, week
)
SELECT repo_id, strftime(to_timestamp(week) AT TIME ZONE 'UTC', '%Y-%m-%d') AS week_start, total AS weekly_commits,
       sum(total) OVER (PARTITION BY repo_id ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative_commits,
       (fetched_at AT TIME ZONE 'UTC') AS source_fetched_at
FROM b
"""

REPO_ACTIVITY_SUMMARY_SQL = f"""
WITH {DISTINCT_STARS_CTE},
repos AS (
  SELECT repo_id FROM repo_snapshots UNION SELECT repo_id FROM stargazer_records
  UNION SELECT repo_id FROM fork_records UNION SELECT repo_id FROM commit_records
),
sn AS (
  SELECT repo_id, arg_max(full_name, fetched_at) AS full_name,
         arg_max(stargazers_count, fetched_at) FILTER (WHERE stargazers_count IS NOT NULL) AS stars_counter
  FROM repo_snapshots GROUP BY repo_id
),
st AS (SELECT repo_id, count(DISTINCT user_id) AS stargazers FROM ds GROUP BY repo_id),
fk AS (SELECT repo_id, count(DISTINCT id) AS forks FROM fork_records GROUP BY repo_id),
cm AS (
  SELECT repo_id, count(DISTINCT sha) AS commits, count(DISTINCT author.id) AS committers,
         min("commit".author.date) AS first_commit_at, max("commit".committer.date) AS last_commit_at
  FROM commit_records GROUP BY repo_id
)
SELECT repos.repo_id, sn.full_name, sn.stars_counter, coalesce(st.stargazers, 0)::BIGINT AS stargazers,
       coalesce(fk.forks, 0)::BIGINT AS forks, coalesce(cm.commits, 0)::BIGINT AS commits,
       coalesce(cm.committers, 0)::BIGINT AS committers,
       (cm.first_commit_at AT TIME ZONE 'UTC') AS first_commit_at, (cm.last_commit_at AT TIME ZONE 'UTC') AS last_commit_at
FROM repos LEFT JOIN sn USING (repo_id) LEFT JOIN st USING (repo_id) LEFT JOIN fk USING (repo_id) LEFT JOIN cm USING (repo_id)
"""

REFERENCE_SQL.update({
    "sink_partitioned_commits": SINK_PARTITIONED_COMMITS_SQL,
    "pruned_incremental_scan": PRUNED_INCREMENTAL_SCAN_SQL,
    "sink_clustered_stargazers": SINK_CLUSTERED_STARGAZERS_SQL,
    "dedupe_commits_by_sha": DEDUPE_COMMITS_BY_SHA_SQL,
    "weekly_active_contributors": WEEKLY_ACTIVE_CONTRIBUTORS_SQL,
    "commits_per_author_monthly": COMMITS_PER_AUTHOR_MONTHLY_SQL,
    "commit_hour_weekday_heatmap": COMMIT_HOUR_WEEKDAY_HEATMAP_SQL,
    "bot_commit_share": BOT_COMMIT_SHARE_SQL,
    "conventional_commit_types": CONVENTIONAL_COMMIT_TYPES_SQL,
    "unlinked_commit_authors": UNLINKED_COMMIT_AUTHORS_SQL,
    "contributor_cohorts": CONTRIBUTOR_COHORTS_SQL,
    "commit_bursts_sessions": COMMIT_BURSTS_SESSIONS_SQL,
    "reconcile_weekly_commits": RECONCILE_WEEKLY_COMMITS_SQL,
    "repo_overview_history": REPO_OVERVIEW_HISTORY_SQL,
    "repo_rename_history": REPO_RENAME_HISTORY_SQL,
    "reconcile_star_counters": RECONCILE_STAR_COUNTERS_SQL,
    "star_velocity_28d": STAR_VELOCITY_28D_SQL,
    "top_growing_repos_monthly": TOP_GROWING_REPOS_MONTHLY_SQL,
    "forecast_star_growth": FORECAST_STAR_GROWTH_SQL,
    "fork_license_mix": FORK_LICENSE_MIX_SQL,
    "fork_topic_counts": FORK_TOPIC_COUNTS_SQL,
    "forkers_who_starred": FORKERS_WHO_STARRED_SQL,
    "contributor_leaderboard_top10": CONTRIBUTOR_LEADERBOARD_TOP10_SQL,
    "weekly_commit_history": WEEKLY_COMMIT_HISTORY_SQL,
    "repo_activity_summary": REPO_ACTIVITY_SUMMARY_SQL,
})


# ---------------------------------------------------------------- streams (their final results)

HOURLY_REFRESH_SQL = f"""
WITH {LOADED_STARS_CTES}, {LOADED_FORKS_CTES}, {LOADED_COMMITS_CTES}, {CURRENT_CONTRIBUTORS_CTE}, {CURRENT_WEEKS_CTE}
SELECT 'stargazers' AS resource, repo_id, count(*)::BIGINT AS rows, (max(starred_at) AT TIME ZONE 'UTC') AS cursor
FROM stars_kept GROUP BY repo_id
UNION ALL SELECT 'forks', repo_id, count(*), max(created_at) AT TIME ZONE 'UTC' FROM forks_kept GROUP BY repo_id
UNION ALL SELECT 'commits', repo_id, count(*), max(author_date) AT TIME ZONE 'UTC' FROM commits_kept GROUP BY repo_id
UNION ALL SELECT 'contributors', repo_id, count(*), NULL FROM contrib_current GROUP BY repo_id
UNION ALL SELECT 'commit_activity', repo_id, count(*), NULL FROM weeks_current GROUP BY repo_id
UNION ALL SELECT 'repo_overview', repo_id, count(*), NULL FROM repo_snapshots GROUP BY repo_id
"""

STREAM_COMMIT_DEDUPE_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY sha ORDER BY load_id, fetched_at) AS landing_no FROM commit_records
)
SELECT sha, repo_id, ("commit".author.date AT TIME ZONE 'UTC') AS author_date, load_id AS first_load_id
FROM f WHERE landing_no = 1
"""

STREAM_FORK_GROWTH_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id, fetched_at) AS landing_no FROM fork_records
)
SELECT repo_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS fork_month, count(*)::BIGINT AS forks
FROM f WHERE landing_no = 1 GROUP BY ALL
"""

STREAM_STAR_COUNTS_HOURLY_SQL = """
WITH runs AS (
  SELECT load_id, max(starred_at) AS m FROM stargazer_records WHERE starred_at IS NOT NULL GROUP BY load_id
),
bounds AS (
  SELECT load_id, max(m) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 24 HOUR AS bound
  FROM runs
),
kept AS (
  SELECT DISTINCT s.repo_id, s."user".id AS user_id, s.starred_at
  FROM stargazer_records s JOIN bounds b USING (load_id)
  WHERE s."user".id IS NOT NULL AND s.starred_at IS NOT NULL AND (b.bound IS NULL OR s.starred_at >= b.bound)
)
SELECT repo_id, date_trunc('hour', starred_at AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS stars
FROM kept GROUP BY ALL
"""

REFERENCE_SQL.update({
    "hourly_refresh": HOURLY_REFRESH_SQL,
})

CONTRIBUTOR_BUS_FACTOR_SQL = f"""
WITH {CURRENT_CONTRIBUTORS_CTE},
p AS (
  SELECT repo_id, id, max(contributions) AS c FROM contrib_current
  WHERE id IS NOT NULL AND contributions IS NOT NULL GROUP BY repo_id, id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY c DESC, id) AS rank,
         sum(c) OVER (PARTITION BY repo_id ORDER BY c DESC, id ROWS UNBOUNDED PRECEDING) AS running,
         sum(c) OVER (PARTITION BY repo_id) AS total
  FROM p
)
SELECT repo_id, count(*)::BIGINT AS contributors, max(total)::BIGINT AS total_contributions,
       min(rank) FILTER (WHERE running >= total * 0.5)::BIGINT AS bus_factor,
       (max(c)::DOUBLE / max(total)) AS top_share
FROM r GROUP BY repo_id
"""

REFERENCE_SQL["contributor_bus_factor"] = CONTRIBUTOR_BUS_FACTOR_SQL

FORKERS_WHO_CONTRIBUTED_SQL = f"""
WITH {DISTINCT_FORKS_CTE}, {DISTINCT_COMMITS_CTE},
f AS (SELECT repo_id, owner.id AS user_id, min(created_at AT TIME ZONE 'UTC') AS forked_at
      FROM df WHERE owner.id IS NOT NULL GROUP BY ALL),
c AS (
  SELECT f.repo_id, f.user_id,
         (epoch_us(min(dc.author_date)) - epoch_us(min(f.forked_at))) / 86400e6 AS days
  FROM f JOIN dc ON dc.repo_id = f.repo_id AND dc.author_id = f.user_id
  WHERE dc.author_date IS NOT NULL AND dc.author_date >= f.forked_at
  GROUP BY f.repo_id, f.user_id
),
p AS (SELECT repo_id, count(*) AS contributed, avg(days) AS avg_days FROM c GROUP BY repo_id),
n AS (SELECT repo_id, count(*) AS forkers FROM f GROUP BY repo_id)
SELECT n.repo_id, n.forkers::BIGINT AS forkers, coalesce(p.contributed, 0)::BIGINT AS contributed,
       coalesce(p.contributed, 0)::DOUBLE / n.forkers AS share, p.avg_days AS avg_days_to_first_commit
FROM n LEFT JOIN p USING (repo_id)
"""

WEEKLY_COMMIT_ANOMALIES_SQL = """
WITH b AS (
  SELECT repo_id, week, arg_max(total, fetched_at) AS total FROM commit_week_fetches GROUP BY repo_id, week
),
s AS (
  SELECT repo_id, strftime(to_timestamp(week) AT TIME ZONE 'UTC', '%Y-%m-%d') AS week_start, total AS weekly_commits,
         count(total) OVER w AS trailing_weeks, avg(total) OVER w AS trailing_mean,
         stddev_samp(total) OVER w AS trailing_std
  FROM b WINDOW w AS (PARTITION BY repo_id ORDER BY week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT repo_id, week_start, weekly_commits, trailing_mean, trailing_std,
       (weekly_commits - trailing_mean) / trailing_std AS z
FROM s WHERE trailing_weeks = 12 AND trailing_std > 0 AND abs((weekly_commits - trailing_mean) / trailing_std) > 3
"""

REFERENCE_SQL["forkers_who_contributed"] = FORKERS_WHO_CONTRIBUTED_SQL
REFERENCE_SQL["weekly_commit_anomalies"] = WEEKLY_COMMIT_ANOMALIES_SQL
