"""What the jobs return, stated in SQL (DuckDB dialect).

These statements are an independent, single-machine restatement of the jobs
of this package, used by the tests to check the Spark results. Each reads the input tables as
views named ``play_apps``, ``appstore_responses`` and ``campaign_rows``.
Floating literals are written with an exponent so that DuckDB computes in
doubles, as Spark does.
"""

from __future__ import annotations

# A plain decimal number, optionally signed, with an optional exponent (as in functions.parsing).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def _num(e: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({e}), '{_NUMBER}') THEN try_cast(trim({e}) AS DOUBLE) END)"


def _whole(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '{_INTEGER}') THEN try_cast({e} AS BIGINT) END)"


def _rating(e: str) -> str:
    return _num(e)


def _reviews(e: str) -> str:
    return f"try_cast(trunc({_num(e)}) AS BIGINT)"


def _size_store(e: str) -> str:
    n = f"try_cast(regexp_replace(upper({e}), '[^0-9.]', '', 'g') AS DOUBLE)"
    return (f"(CASE WHEN upper({e}) LIKE '%M%' THEN {n} WHEN upper({e}) LIKE '%K%' THEN {n} / 1024e0 "
            f"WHEN upper({e}) LIKE '%G%' THEN {n} * 1024e0 END)")


def _size_unified(e: str) -> str:
    n = f"try_cast(regexp_extract(upper({e}), '[0-9.]+') AS DOUBLE)"
    return (f"(CASE WHEN upper({e}) LIKE '%K%' THEN {n} / 1024e0 WHEN upper({e}) LIKE '%G%' THEN {n} * 1024e0 "
            f"WHEN upper({e}) LIKE '%M%' THEN {n} ELSE {n} / 1048576e0 END)")


def _installs_store(e: str) -> str:
    return _whole(f"replace(replace({e}, ',', ''), '+', '')")


def _installs_unified(e: str) -> str:
    return f"(CASE WHEN {e} = 'Free' THEN 0::BIGINT ELSE {_installs_store(e)} END)"


def _price_store(e: str) -> str:
    stripped = f"replace({e}, '$', '')"
    return f"coalesce({_num(stripped)}, 0e0)"


def _price_unified(e: str) -> str:
    stripped = f"replace(replace(replace({e}, '$', ''), '€', ''), '₹', '')"
    return f"coalesce({_num(stripped)}, 0e0)"


def _updated(e: str) -> str:
    return (f"coalesce(try_strptime({e}, '%B %d, %Y'), try_strptime({e}, '%b %d, %Y'), "
            f"try_strptime({e}, '%Y-%m-%d'))")


def _iso(e: str) -> str:
    return f"(try_cast({e} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def _round(e: str, digits: int = 2) -> str:
    scale = f"1e{digits}"
    return f"(round_even(({e}) * {scale}, 0) / {scale})"


def _rmean(x: str, digits: int = 2) -> str:
    """Mean of x rounded half to even, exactly: integer arithmetic on the 12-decimal sum."""
    n = f"(CAST(sum(CAST({x} AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * {10 ** digits})"
    d = f"(count({x})::HUGEINT * 1000000000000)"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    return (f"(CASE WHEN count({x}) > 0 THEN ({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} "
            f"THEN {q} % 2 ELSE 0 END)::DOUBLE / 1e{digits} END)")


PLAY_COLUMNS = ("app", "category", "rating", "reviews", "size", "installs", "type", "price",
                "content_rating", "genres", "last_updated", "current_ver", "android_ver", "developer")

# The one-store cleaned catalog.
CLEAN_PLAY_CATALOG = f"""
SELECT app, category, rating, reviews, size_mb, installs, "type", price, content_rating, genres,
       last_updated, current_ver, android_ver, developer
FROM (
  SELECT app, category, {_rating('rating')} AS rating, {_reviews('reviews')} AS reviews,
         {_size_store('size')} AS size_mb, {_installs_store('installs')} AS installs, "type",
         {_price_store('price')} AS price, content_rating, genres, {_updated('last_updated')} AS last_updated,
         current_ver, android_ver, developer
  FROM (SELECT DISTINCT * FROM play_apps)
) WHERE rating BETWEEN 1 AND 5
"""

# The cross-platform cleaned catalog.
CLEAN_PLAY_CATALOG_UNIFIED = f"""
SELECT * FROM (
  SELECT app, category, {_rating('rating')} AS rating, {_reviews('reviews')} AS reviews, size, installs, "type",
         price, content_rating, genres, last_updated, current_ver, android_ver, developer,
         {_size_unified('size')} AS size_mb, {_installs_unified('installs')} AS installs_numeric,
         {_price_unified('price')} AS price_usd, {_updated('last_updated')} AS last_updated_date
  FROM (SELECT DISTINCT * FROM play_apps)
) WHERE rating BETWEEN 1 AND 5
"""

_APP_RESULTS = "SELECT unnest(results) AS r FROM appstore_responses"


def _bytes_mb(e: str) -> str:
    return f"(CASE WHEN {_num(e)} <> 0 THEN {_num(e)} / 1048576e0 END)"


# The cleaned Play rows in the twelve-column unified layout.
CONFORM_PLAY_APPS = f"""
SELECT app AS app_name, 'Google Play' AS platform, category, rating, reviews AS review_count, price_usd, size_mb,
       installs_numeric AS installs, last_updated_date AS last_updated, content_rating, developer, "type"
FROM ({CLEAN_PLAY_CATALOG_UNIFIED})
"""

# Every App Store search result in the same layout.
CONFORM_APPSTORE_APPS = f"""
SELECT r.trackName AS app_name, 'App Store' AS platform, r.primaryGenreName AS category, r.averageUserRating AS rating,
       r.userRatingCount AS review_count, r.price AS price_usd, {_bytes_mb('r.fileSizeBytes')} AS size_mb,
       NULL::BIGINT AS installs, {_iso('r.currentVersionReleaseDate')} AS last_updated,
       r.contentAdvisoryRating AS content_rating, r.artistName AS developer,
       CASE WHEN r.price > 0 THEN 'Paid' ELSE 'Free' END AS "type"
FROM ({_APP_RESULTS})
"""

# Both stores in the twelve-column unified layout.
UNIFY_CATALOGS = f"""
{CONFORM_PLAY_APPS}
UNION ALL
{CONFORM_APPSTORE_APPS}
"""

UNIFY_CATALOGS_STORE = f"""
SELECT app AS app_name, 'Google Play' AS platform, category, rating, reviews AS review_count, price, size_mb,
       installs, last_updated, content_rating, developer
FROM ({CLEAN_PLAY_CATALOG})
UNION ALL
SELECT coalesce(r.trackName, ''), 'App Store', coalesce(r.primaryGenreName, ''), r.averageUserRating,
       r.userRatingCount, coalesce(r.price, 0e0), {_bytes_mb('r.fileSizeBytes')}, NULL::BIGINT,
       {_iso('r.currentVersionReleaseDate')}, coalesce(r.contentAdvisoryRating, ''), coalesce(r.artistName, '')
FROM ({_APP_RESULTS})
"""

FLATTEN_APPSTORE_RESPONSES = f"""
SELECT response_id, search_term, country, fetched_at AT TIME ZONE 'UTC' AS fetched_at, rank::INT AS rank,
       r.trackId AS track_id, r.trackName AS track_name, r.primaryGenreName AS primary_genre_name,
       r.averageUserRating AS average_user_rating, r.userRatingCount AS user_rating_count, r.price AS price,
       {_whole('r.fileSizeBytes')} AS file_size_bytes, {_iso('r.currentVersionReleaseDate')} AS release_ts,
       r.contentAdvisoryRating AS content_advisory_rating, r.artistName AS artist_name
FROM (SELECT response_id, search_term, country, fetched_at, unnest(results) AS r,
             unnest(generate_series(1, len(results))) AS rank
      FROM appstore_responses WHERE len(results) > 0)
"""

DEDUP_ROWS = "SELECT DISTINCT * FROM play_apps"

FILTER_VALID_RATING = f"""
SELECT * REPLACE ({_rating('rating')} AS rating) FROM play_apps WHERE {_rating('rating')} BETWEEN 1 AND 5
"""

CLEAN_SIZE_STORE = f"SELECT size, {_size_store('size')} AS size_mb FROM (SELECT DISTINCT size FROM play_apps)"
CLEAN_SIZE_UNIFIED = f"SELECT size, {_size_unified('size')} AS size_mb FROM (SELECT DISTINCT size FROM play_apps)"
CLEAN_INSTALLS = (f"SELECT installs, {_installs_store('installs')} AS installs_store, "
                  f"{_installs_unified('installs')} AS installs_unified FROM (SELECT DISTINCT installs FROM play_apps)")
CLEAN_PRICE = (f"SELECT price, {_price_store('price')} AS price_store, {_price_unified('price')} AS price_unified "
               f"FROM (SELECT DISTINCT price FROM play_apps)")
CLEAN_REVIEWS = f"SELECT reviews, {_reviews('reviews')} AS review_count FROM (SELECT DISTINCT reviews FROM play_apps)"
CLEAN_UPDATED = (f"SELECT last_updated, {_updated('last_updated')} AS updated_at "
                 f"FROM (SELECT DISTINCT last_updated FROM play_apps)")

PROFILE_MISSING = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" = 'NaN') AS null_count, "
    f"count(*) AS rows, 14 AS columns FROM play_apps"
    for c in PLAY_COLUMNS
)
PROFILE_MISSING = f"SELECT * FROM ({PROFILE_MISSING}) WHERE null_count > 0"

PROFILE_DUPLICATES = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM play_apps)) AS duplicate_rows
FROM play_apps
"""


def _describe(source: str, value: str, label_col: str | None = None, label: str | None = None) -> str:
    head = f"'{label}' AS {label_col}, " if label_col else ""
    return (f"SELECT {head}count({value}) AS count, avg({value}) AS mean, stddev_samp({value}) AS std, "
            f"min({value}) AS min, quantile_cont({value}, 0.25) AS p25, quantile_cont({value}, 0.5) AS p50, "
            f"quantile_cont({value}, 0.75) AS p75, max({value}) AS max FROM ({source}) WHERE {value} IS NOT NULL")


_C = f"({CLEAN_PLAY_CATALOG})"
_U = f"({UNIFY_CATALOGS})"

_TEXT_COLUMNS = ("app", "category", "type", "content_rating", "genres", "current_ver", "android_ver", "developer")
_NUMERIC_COLUMNS = ("rating", "reviews", "size_mb", "installs", "price")


def _text_profile(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, sum(f) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
            f"NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max, "
            f"count(*) AS distinct, arg_min(v, (-f, v)) AS top, max(f) AS freq "
            f"FROM (SELECT \"{c}\" AS v, count(*) AS f FROM {_C} WHERE \"{c}\" IS NOT NULL GROUP BY 1)")


PROFILE_COLUMNS = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, *, NULL::BIGINT AS distinct, NULL AS top, NULL::BIGINT AS freq FROM "
     f"({_describe(_C, f'CAST({c} AS DOUBLE)')})" for c in _NUMERIC_COLUMNS]
    + [_text_profile(c) for c in _TEXT_COLUMNS]
    + [f"SELECT 'last_updated', count(last_updated), NULL, NULL, epoch(min(last_updated))::DOUBLE, NULL, NULL, NULL, "
       f"epoch(max(last_updated))::DOUBLE, NULL, NULL, NULL FROM {_C}"]
)

CATEGORY_COUNTS = f"""
SELECT category, count(*) AS apps, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank
FROM {_C} WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_RATINGS = f"""
SELECT category, {_rmean('rating')} AS mean_rating, count(rating) AS rating_count,
       row_number() OVER (ORDER BY avg(rating::DECIMAL(38,12)) DESC, category)::INT AS rank
FROM {_C} WHERE category IS NOT NULL GROUP BY category HAVING count(rating) >= 10
"""

RATING_REVIEW_STATS = (f"{_describe(_C, 'rating', 'measure', 'rating')} UNION ALL "
                       f"{_describe(_C, 'CAST(reviews AS DOUBLE)', 'measure', 'reviews')}")

RATING_DISTRIBUTION = f"SELECT rating, count(*) AS apps FROM {_C} WHERE rating IS NOT NULL GROUP BY rating"

FREE_PAID_SPLIT = f"""
SELECT 'free' AS kind, count(*) FILTER (WHERE price = 0) AS apps,
       100e0 * count(*) FILTER (WHERE price = 0) / count(*) AS pct FROM {_C}
UNION ALL
SELECT 'paid', count(*) FILTER (WHERE price > 0), 100e0 * count(*) FILTER (WHERE price > 0) / count(*) FROM {_C}
"""


def _bands(source: str, value: str, bands) -> str:
    labels = ", ".join(f"('{label}', {i + 1})" for i, (_, label) in enumerate(bands))
    case = " ".join(
        f"WHEN {value} <= {edge}e0 THEN '{label}'" if edge is not None else f"ELSE '{label}'"
        for edge, label in bands
    )
    return (f"SELECT b.band, b.band_order::INT AS band_order, count(x.band) AS apps "
            f"FROM (VALUES {labels}) b(band, band_order) LEFT JOIN "
            f"(SELECT CASE {case} END AS band FROM ({source}) WHERE {value} > 0) x ON x.band = b.band "
            f"GROUP BY b.band, b.band_order")


_STORE_PRICE_BANDS = ((1, "$0-1"), (5, "$1-5"), (10, "$5-10"), (20, "$10-20"), (None, "$20+"))
_UNIFIED_PRICE_BANDS = ((1, "$0-1"), (3, "$1-3"), (5, "$3-5"), (10, "$5-10"), (20, "$10-20"), (None, "$20+"))
_SIZE_BANDS = ((10, "Small"), (50, "Medium"), (100, "Large"), (500, "Very Large"), (None, "Huge"))

PRICE_BANDS_STORE = _bands(CLEAN_PLAY_CATALOG, "price", _STORE_PRICE_BANDS)
SIZE_BANDS = _bands(CLEAN_PLAY_CATALOG, "size_mb", _SIZE_BANDS)
PRICE_BANDS_UNIFIED = _bands(UNIFY_CATALOGS, "price_usd", _UNIFIED_PRICE_BANDS)

SIZE_STATS = _describe(_C, "size_mb")

CATEGORY_SUMMARY = f"""
WITH c AS ({CATEGORY_COUNTS})
SELECT (SELECT count(*) FROM c) AS categories,
       (SELECT category FROM c WHERE rank = 1) AS top_category,
       (SELECT apps FROM c WHERE rank = 1) AS top_category_apps,
       (SELECT list({{'category': category, 'apps': apps}} ORDER BY rank) FROM c WHERE rank <= 10) AS top10
"""

PRICING_SUMMARY = f"""
SELECT count(*) FILTER (WHERE price = 0) AS free_apps, count(*) FILTER (WHERE price > 0) AS paid_apps,
       coalesce(avg(price) FILTER (WHERE price > 0), 0e0) AS mean_paid_price, max(price) AS max_price,
       100e0 * count(*) FILTER (WHERE price = 0) / count(*) AS pct_free
FROM {_C}
"""

QUALITY_SUMMARY = f"""
SELECT avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       count(*) FILTER (WHERE rating >= 4) AS rated_4_plus, 100e0 * count(*) FILTER (WHERE rating >= 4) / count(*) AS pct_4_plus,
       count(*) FILTER (WHERE rating <= 2) AS rated_2_or_less
FROM {_C}
"""

ENGAGEMENT_SIZE_SUMMARY = f"""
SELECT avg(reviews) AS mean_reviews, quantile_cont(reviews, 0.5) AS median_reviews, avg(size_mb) AS mean_size_mb,
       quantile_cont(size_mb, 0.5) AS median_size_mb,
       CASE WHEN count(size_mb) > 0 THEN 100e0 * count(*) FILTER (WHERE size_mb > 100) / count(size_mb) END AS pct_over_100mb
FROM {_C}
"""

TOP_RATED_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY avg(rating) DESC, category)::INT AS rank, category, avg(rating) AS mean_rating
FROM {_C} WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 10
"""


def _histogram(source: str, value: str, bins: int, measure: str | None = None) -> str:
    head = f"'{measure}' AS measure, " if measure else ""
    return f"""
(WITH v AS (SELECT CAST({value} AS DOUBLE) AS x FROM ({source}) WHERE {value} IS NOT NULL),
 r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5e0 ELSE min(x) END AS a,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5e0 ELSE max(x) END AS b FROM v),
 e AS (SELECT i, a + i * (b - a) / {bins} AS edge FROM r, range(1, {bins}) t(i)),
 binned AS (SELECT 1 + (SELECT count(*) FROM e WHERE e.edge <= v.x) AS bin FROM v),
 counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
 SELECT {head}(k + 1)::INT AS bin, a + k * (b - a) / {bins} AS lower, a + (k + 1) * (b - a) / {bins} AS upper,
        coalesce(n, 0) AS count
 FROM r, range(0, {bins}) t(k) LEFT JOIN counts ON counts.bin = k + 1 WHERE a IS NOT NULL)
"""


CATALOG_HISTOGRAMS = (
    _histogram(CLEAN_PLAY_CATALOG, "rating", 20, "rating") + " UNION ALL "
    + _histogram(f"SELECT * FROM {_C} WHERE price > 0", "price", 30, "paid_price") + " UNION ALL "
    + _histogram(CLEAN_PLAY_CATALOG, "size_mb", 30, "size_mb")
)

PLATFORM_DISTRIBUTION = f"""
SELECT platform, count(*) AS apps, 100e0 * count(*) / sum(count(*)) OVER () AS pct FROM {_U} GROUP BY platform
"""

PLATFORM_RATINGS = f"""
SELECT platform, {_rmean('rating', 3)} AS mean_rating, count(rating) AS rating_count FROM {_U} GROUP BY platform
"""

PLATFORM_PRICES = f"""
SELECT platform, "type", {_rmean('price_usd')} AS mean_price, count(price_usd) AS price_count
FROM {_U} WHERE "type" IS NOT NULL GROUP BY platform, "type"
"""

PLATFORM_PROFILE = f"""
WITH v AS ({UNIFY_CATALOGS_STORE}),
top AS (SELECT platform, list(category ORDER BY n DESC, category) AS cats FROM (
          SELECT platform, category, count(*) AS n,
                 row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, category) AS r
          FROM v WHERE category IS NOT NULL GROUP BY platform, category) WHERE r <= 5 GROUP BY platform)
SELECT v.platform, count(*) AS apps, avg(rating) AS mean_rating, avg(price) AS mean_price,
       100e0 * count(*) FILTER (WHERE price = 0) / count(*) AS pct_free, coalesce(any_value(top.cats), []) AS top_categories,
       (SELECT count(*) FROM v) AS total_apps
FROM v LEFT JOIN top USING (platform) GROUP BY v.platform
"""

CATEGORY_PERFORMANCE = f"""
SELECT category, {_rmean('rating')} AS avg_rating, count(rating) AS app_count,
       {_rmean('review_count')} AS avg_reviews, {_round('quantile_cont(review_count, 0.5)')} AS median_reviews,
       {_rmean('price_usd')} AS avg_price, {_round('max(price_usd)')} AS max_price, {_rmean('size_mb')} AS avg_size_mb,
       row_number() OVER (ORDER BY {_rmean('rating')} DESC NULLS LAST, category)::INT AS rank
FROM {_U} WHERE category IS NOT NULL GROUP BY category HAVING count(*) >= 5
"""

MARKET_OPPORTUNITIES = f"""
WITH per AS (
  SELECT category, {_rmean('rating')} AS avg_rating, count(rating) AS app_count,
         {_rmean('review_count')} AS avg_reviews, {_rmean('price_usd')} AS avg_price
  FROM {_U} WHERE category IS NOT NULL GROUP BY category),
sc AS (SELECT *, CASE WHEN app_count > 0 THEN 1e0 / (app_count / 100e0) END AS comp, avg_reviews / 10000e0 AS eng,
              (5e0 - avg_rating) * 2e0 AS qg FROM per),
mm AS (SELECT min(comp) AS c0, max(comp) AS c1, min(eng) AS e0, max(eng) AS e1, min(qg) AS q0, max(qg) AS q1 FROM sc),
scaled AS (
  SELECT category, avg_rating, app_count, avg_reviews, avg_price,
         CASE WHEN comp IS NULL THEN NULL WHEN c1 = c0 THEN 0e0 ELSE (comp - c0) / (c1 - c0) END AS competition_score,
         CASE WHEN eng IS NULL THEN NULL WHEN e1 = e0 THEN 0e0 ELSE (eng - e0) / (e1 - e0) END AS engagement_score,
         CASE WHEN qg IS NULL THEN NULL WHEN q1 = q0 THEN 0e0 ELSE (qg - q0) / (q1 - q0) END AS quality_gap_score
  FROM sc, mm),
scored AS (SELECT *, 0.4e0 * coalesce(competition_score, 0e0) + 0.3e0 * coalesce(engagement_score, 0e0)
                     + 0.3e0 * coalesce(quality_gap_score, 0e0) AS opportunity_score
           FROM scaled WHERE app_count BETWEEN 5 AND 100)
SELECT *, row_number() OVER (ORDER BY opportunity_score DESC, category)::INT AS rank FROM scored
"""

TYPE_DISTRIBUTION = f"""
SELECT "type", apps, pct FROM (
  SELECT "type", count(*) AS apps, 100e0 * count(*) / sum(count(*)) OVER () AS pct FROM {_U} GROUP BY "type")
WHERE "type" IS NOT NULL
"""

PAID_APPS_BANDED = f"""
SELECT app_name, platform, category, rating, review_count, price_usd, "type",
       CASE WHEN price_usd <= 1 THEN '$0-1' WHEN price_usd <= 3 THEN '$1-3' WHEN price_usd <= 5 THEN '$3-5'
            WHEN price_usd <= 10 THEN '$5-10' WHEN price_usd <= 20 THEN '$10-20' ELSE '$20+' END AS price_range
FROM {_U} WHERE price_usd > 0
"""

CATEGORY_PAID_PRICES = f"""
SELECT category, mean_price, paid_apps, row_number() OVER (ORDER BY m DESC, category)::INT AS rank
FROM (SELECT category, avg(price_usd::DECIMAL(38,12)) AS m, {_rmean('price_usd')} AS mean_price, count(*) AS paid_apps FROM {_U}
      WHERE price_usd > 0 AND category IS NOT NULL GROUP BY category HAVING count(*) >= 3)
ORDER BY rank LIMIT 10
"""

HIGH_PERFORMERS = f"""
WITH u AS {_U}
SELECT app_name, platform, category, rating, review_count, price_usd, size_mb FROM u
WHERE rating >= 4 AND review_count >= (SELECT quantile_cont(review_count, 0.8) FROM u)
"""

HIGH_PERFORMER_PROFILE = f"""
SELECT count(*) AS apps, avg(rating) AS mean_rating, avg(review_count) AS mean_reviews, avg(price_usd) AS mean_price,
       avg(size_mb) AS mean_size_mb FROM ({HIGH_PERFORMERS})
"""

HIGH_PERFORMER_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category, count(*) AS apps
FROM ({HIGH_PERFORMERS}) WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 5
"""

MARKET_SUMMARY = f"""
SELECT count(*) AS total_apps, count(*) FILTER (WHERE platform = 'Google Play') AS play_apps_n,
       count(*) FILTER (WHERE platform = 'App Store') AS appstore_apps_n, count(DISTINCT category) AS categories,
       count(DISTINCT developer) AS developers, avg(rating) AS mean_rating
FROM {_U}
"""

RATING_CROSSTAB = f"""
SELECT category, avg(rating) FILTER (WHERE platform = 'Google Play') AS google_play,
       avg(rating) FILTER (WHERE platform = 'App Store') AS app_store
FROM {_U} WHERE rating IS NOT NULL AND category IS NOT NULL GROUP BY category
"""

TOP_REVIEWED_APPS = f"""
SELECT row_number() OVER (ORDER BY review_count DESC, app_name, platform, category, rating NULLS LAST)::INT AS rank,
       app_name, platform, category, rating, review_count
FROM {_U} WHERE review_count IS NOT NULL ORDER BY rank LIMIT 20
"""

TOP_RATED_APPS = f"""
SELECT row_number() OVER (ORDER BY rating DESC, app_name, platform, category, review_count DESC NULLS LAST)::INT AS rank,
       app_name, platform, category, rating, review_count
FROM {_U} WHERE rating IS NOT NULL ORDER BY rank LIMIT 20
"""

TOP_CATEGORIES_PER_PLATFORM = f"""
SELECT platform, rank, category, apps FROM (
  SELECT platform, category, count(*) AS apps,
         row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, category)::INT AS rank
  FROM {_U} WHERE category IS NOT NULL GROUP BY platform, category) WHERE rank <= 5
"""

TOP_ENGAGEMENT_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY avg_reviews DESC NULLS LAST, category)::INT AS rank, category, avg_reviews,
       avg_rating, app_count
FROM ({CATEGORY_PERFORMANCE}) ORDER BY rank LIMIT 10
"""

SIZE_HISTOGRAM_TRIMMED = _histogram(
    f"WITH s AS (SELECT size_mb FROM {_U} WHERE size_mb IS NOT NULL) "
    f"SELECT size_mb FROM s WHERE (SELECT max(size_mb) FROM s) > 0 "
    f"AND size_mb <= (SELECT quantile_cont(size_mb, 0.95) FROM s)",
    "size_mb", 30,
)


def _box(source: str, key: str, value: str) -> str:
    return f"""
WITH v AS (SELECT {key} AS k, CAST({value} AS DOUBLE) AS x FROM ({source}) WHERE {value} IS NOT NULL),
q AS (SELECT k, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k)
SELECT q.k AS {key}, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= q1 - 1.5e0 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5e0 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5e0 * (q3 - q1) OR x > q3 + 1.5e0 * (q3 - q1)) AS outliers
FROM v JOIN q USING (k) GROUP BY q.k
"""


RATING_BOX_BY_PLATFORM = _box(UNIFY_CATALOGS, "platform", "rating")

PRICE_BOX_BY_CATEGORY = _box(
    f"WITH p AS (SELECT * FROM {_U} WHERE price_usd > 0 AND category IS NOT NULL), "
    f"t AS (SELECT category FROM p GROUP BY category ORDER BY count(*) DESC, category LIMIT 8) "
    f"SELECT p.* FROM p JOIN t USING (category)",
    "category", "price_usd",
)

PAID_PRICE_STATS = (
    _describe(f"SELECT price AS x FROM {_C} WHERE price > 0", "x", "source", "store") + " UNION ALL "
    + _describe(f"SELECT price_usd AS x FROM {_U} WHERE price_usd > 0", "x", "source", "unified")
)

APP_ENGAGEMENT_SCORE = f"""
SELECT app_name, platform, category, rating, review_count, installs,
       (0.4e0 * review_count + 0.6e0 * rating * installs) / 1000e0 AS engagement_score
FROM {_U}
"""

STORE_CATALOG_REPORT = f"""
WITH c AS {_C}, cc AS ({CATEGORY_COUNTS})
SELECT count(*) AS total_apps, (SELECT count(*) FROM cc) AS categories,
       (SELECT category FROM cc WHERE rank = 1) AS top_category, (SELECT apps FROM cc WHERE rank = 1) AS top_category_apps,
       avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       count(*) FILTER (WHERE rating >= 4) AS rated_4_plus, 100e0 * count(*) FILTER (WHERE rating >= 4) / count(*) AS pct_4_plus,
       count(*) FILTER (WHERE rating <= 2) AS rated_2_or_less, count(*) FILTER (WHERE price = 0) AS free_apps,
       count(*) FILTER (WHERE price > 0) AS paid_apps, 100e0 * count(*) FILTER (WHERE price = 0) / count(*) AS pct_free,
       coalesce(avg(price) FILTER (WHERE price > 0), 0e0) AS mean_paid_price, max(price) AS max_price,
       quantile_cont(reviews, 0.5) AS median_reviews
FROM c
"""

MARKET_REPORT = f"""
WITH u AS {_U}
SELECT count(*) AS total_apps, count(*) FILTER (WHERE platform = 'Google Play') AS play_apps_n,
       count(*) FILTER (WHERE platform = 'App Store') AS appstore_apps_n, count(DISTINCT category) AS categories,
       count(DISTINCT developer) AS developers, avg(rating) AS mean_rating,
       100e0 * count(*) FILTER (WHERE "type" = 'Free') / count(*) AS pct_free,
       count(*) FILTER (WHERE price_usd > 0) AS paid_apps,
       (SELECT count(*) FROM ({HIGH_PERFORMERS})) AS high_performers,
       (SELECT category FROM ({MARKET_OPPORTUNITIES}) WHERE rank = 1) AS top_opportunity
FROM u
"""

# ---- campaign tables -------------------------------------------------------

CONFORM_FUNNEL_COLUMNS = """
SELECT campaign AS segment, spend_usd AS spend, impressions, clicks, installs, signups, first_purchase,
       repeat_purchase, revenue_usd AS revenue
FROM campaign_rows
"""

CONFORM_SEO_COLUMNS = """
SELECT seo_category AS category, search_volume, avg_position, conversion_rate, organic_traffic, clicks
FROM campaign_rows
"""


def _funnel_totals(keys: str) -> str:
    return f"""
SELECT {keys}, coalesce(sum(spend_usd), 0e0) AS total_spend, coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
       coalesce(sum(clicks), 0)::BIGINT AS total_clicks, coalesce(sum(installs), 0)::BIGINT AS total_installs,
       coalesce(sum(signups), 0)::BIGINT AS total_signups, coalesce(sum(first_purchase), 0)::BIGINT AS total_first_purchases,
       coalesce(sum(repeat_purchase), 0)::BIGINT AS total_repeat_purchases, coalesce(sum(revenue_usd), 0e0) AS total_revenue
FROM (SELECT *, campaign AS segment FROM campaign_rows) WHERE segment IS NOT NULL GROUP BY {keys}
"""


def _ratio(n: str, d: str, scale: str = "1e0") -> str:
    return f"(CASE WHEN {d} > 0 THEN CAST({n} AS DOUBLE) / {d} * {scale} ELSE 0e0 END)"


def _funnel_metrics(totals: str) -> str:
    return f"""
SELECT *, {_ratio('ltv', 'cac')} AS ltv_cac_ratio FROM (
  SELECT *, CASE WHEN total_first_purchases > 0
                 THEN total_revenue / total_first_purchases * (1e0 + repeat_purchase_rate / 100e0) ELSE 0e0 END AS ltv
  FROM (
    SELECT *, {_ratio('total_clicks', 'total_impressions', '100e0')} AS ctr,
           {_ratio('total_installs', 'total_clicks', '100e0')} AS install_rate,
           {_ratio('total_signups', 'total_installs', '100e0')} AS signup_rate,
           {_ratio('total_first_purchases', 'total_signups', '100e0')} AS first_purchase_rate,
           {_ratio('total_repeat_purchases', 'total_first_purchases', '100e0')} AS repeat_purchase_rate,
           {_ratio('total_spend', 'total_first_purchases')} AS cac,
           {_ratio('total_revenue', 'total_spend')} AS roas
    FROM ({totals})))
"""


FUNNEL_TOTALS = _funnel_totals("segment")
_FUNNEL_RAW = _funnel_metrics(FUNNEL_TOTALS)
FUNNEL_METRICS = f"""
SELECT segment, total_spend, total_impressions, total_clicks, total_installs, total_signups, total_first_purchases,
       total_repeat_purchases, total_revenue, ctr, install_rate, signup_rate, first_purchase_rate, repeat_purchase_rate,
       cac, roas, ltv AS estimated_ltv, ltv_cac_ratio
FROM ({_FUNNEL_RAW})
"""
_F = f"({FUNNEL_METRICS})"

CAMPAIGN_METRICS_BY_FILE = f"""
SELECT source_file, segment, total_spend, total_first_purchases, total_revenue, ctr, install_rate, signup_rate,
       first_purchase_rate, repeat_purchase_rate, cac, roas, ltv AS estimated_ltv, ltv_cac_ratio
FROM ({_funnel_metrics(_funnel_totals('source_file, segment'))})
"""

FUNNEL_AVERAGES = f"""
SELECT count(*) AS segments, avg(ctr) AS avg_ctr, avg(install_rate) AS avg_install_rate, avg(signup_rate) AS avg_signup_rate,
       avg(first_purchase_rate) AS avg_first_purchase_rate, avg(repeat_purchase_rate) AS avg_repeat_purchase_rate,
       avg(roas) AS avg_roas, avg(cac) AS avg_cac, avg(ltv_cac_ratio) AS avg_ltv_cac
FROM {_F}
"""

FUNNEL_KPI_SUMMARY = f"""
SELECT sum(total_spend) AS total_spend, sum(total_revenue) AS total_revenue, avg(roas) AS mean_roas, avg(cac) AS mean_cac,
       avg(estimated_ltv) AS mean_ltv, CASE WHEN avg(cac) <> 0 THEN avg(estimated_ltv) / avg(cac) END AS ltv_cac_of_means,
       arg_min(segment, (-roas, segment)) AS best_segment, arg_min(segment, (roas, segment)) AS worst_segment
FROM {_F}
"""

FUNNEL_METRIC_MATRIX = f"""
SELECT segment, metric, value FROM (SELECT * FROM {_F} ORDER BY segment LIMIT 10)
UNPIVOT (value FOR metric IN (ctr, install_rate, signup_rate, first_purchase_rate, repeat_purchase_rate, roas))
"""

SEGMENTS_BY_ROAS = f"""
SELECT 'top' AS list, rank, segment, roas, cac, ltv_cac_ratio FROM (
  SELECT *, row_number() OVER (ORDER BY roas DESC, segment)::INT AS rank FROM {_F}) WHERE rank <= 3
UNION ALL
SELECT 'bottom', rank, segment, roas, cac, ltv_cac_ratio FROM (
  SELECT *, row_number() OVER (ORDER BY roas, segment)::INT AS rank FROM {_F}) WHERE rank <= 3
"""

SEGMENTS_BY_LTV_CAC = f"""
SELECT rank, segment, ltv_cac_ratio, estimated_ltv, cac FROM (
  SELECT *, row_number() OVER (ORDER BY ltv_cac_ratio DESC, segment)::INT AS rank FROM {_F}) WHERE rank <= 3
"""

BEST_WORST_SEGMENT = f"""
SELECT 'best' AS which, segment, roas, cac, ltv_cac_ratio, first_purchase_rate FROM (
  SELECT * FROM {_F} ORDER BY roas DESC, segment LIMIT 1)
UNION ALL
SELECT 'worst', segment, roas, cac, ltv_cac_ratio, first_purchase_rate FROM (
  SELECT * FROM {_F} ORDER BY roas, segment LIMIT 1)
"""

SEGMENTS_BY_PROFIT = f"""
SELECT rank, segment, profit, total_revenue, total_spend FROM (
  SELECT *, total_revenue - total_spend AS profit,
         row_number() OVER (ORDER BY total_revenue - total_spend DESC, segment)::INT AS rank FROM {_F}) WHERE rank <= 10
"""

SEO_TOTALS = """
SELECT seo_category AS category, coalesce(sum(search_volume), 0)::BIGINT AS total_search_volume,
       avg(avg_position) AS avg_position, avg(conversion_rate) AS conversion_rate,
       coalesce(sum(organic_traffic), 0)::BIGINT AS total_organic_traffic, coalesce(sum(clicks), 0)::BIGINT AS total_clicks
FROM campaign_rows WHERE seo_category IS NOT NULL GROUP BY seo_category
"""

_CTR = """(CASE WHEN avg_position <= 10 THEN coalesce(
    ([28e0, 15e0, 11e0, 8e0, 7e0, 5e0, 4e0, 3e0, 2e0, 2e0])[CASE WHEN floor(avg_position) BETWEEN 1 AND 10
                                                               THEN floor(avg_position)::INT END], 1e0)
  WHEN avg_position <= 20 THEN 1e0 ELSE 0.5e0 END)"""

SEO_METRICS = f"""
SELECT *,
  0.4e0 * (CASE WHEN total_search_volume > 0 THEN least(total_search_volume / 10000e0, 1e0) ELSE 0e0 END)
  + 0.4e0 * (CASE WHEN avg_position > 0 THEN greatest(0e0, (50e0 - avg_position) / 50e0) ELSE 0e0 END)
  + 0.2e0 * (CASE WHEN conversion_rate > 0 THEN conversion_rate / 100e0 ELSE 0e0 END) AS opportunity_score,
  CASE WHEN avg_position > 0 THEN total_search_volume * {_CTR} / 100e0 ELSE 0e0 END AS traffic_potential
FROM ({SEO_TOTALS})
"""
_S = f"({SEO_METRICS})"

SEO_UNDERPERFORMERS = f"""
SELECT category, total_search_volume, avg_position, rank FROM (
  SELECT *, row_number() OVER (ORDER BY total_search_volume DESC, category)::INT AS rank FROM {_S}
  WHERE total_search_volume > (SELECT quantile_cont(total_search_volume, 0.5) FROM {_S}) AND avg_position > 10)
WHERE rank <= 5
"""

SEO_SUMMARY = f"""
SELECT count(*) AS categories, sum(total_search_volume)::BIGINT AS total_search_volume,
       trunc(avg(total_search_volume))::BIGINT AS avg_search_volume, avg(avg_position) AS avg_position,
       trunc(sum(traffic_potential))::BIGINT AS total_traffic_potential
FROM {_S}
"""

TOP_SEO_OPPORTUNITIES = f"""
SELECT rank, category, opportunity_score, total_search_volume, avg_position, conversion_rate,
       trunc(traffic_potential)::BIGINT AS traffic_potential FROM (
  SELECT *, row_number() OVER (ORDER BY opportunity_score DESC, category)::INT AS rank FROM {_S}) WHERE rank <= 5
"""

TRAFFIC_POTENTIAL_SHARE = f"""
SELECT rank, category, traffic_potential,
       CASE WHEN sum(traffic_potential) OVER () > 0 THEN 100e0 * traffic_potential / sum(traffic_potential) OVER ()
            ELSE 0e0 END AS share_pct
FROM (SELECT *, row_number() OVER (ORDER BY traffic_potential DESC, category)::INT AS rank FROM {_S}) WHERE rank <= 8
"""

CAMPAIGN_REPORT = f"""
SELECT (SELECT count(*) FROM {_F}) AS segments,
       (SELECT arg_min(segment, (-roas, segment)) FROM {_F}) AS best_segment,
       (SELECT max(roas) FROM {_F}) AS best_roas,
       (SELECT avg(ctr) FROM {_F}) AS mean_ctr, (SELECT avg(roas) FROM {_F}) AS mean_roas,
       (SELECT avg(cac) FROM {_F}) AS mean_cac, (SELECT avg(ltv_cac_ratio) FROM {_F}) AS mean_ltv_cac,
       (SELECT count(*) FROM {_S}) AS seo_categories,
       (SELECT sum(total_search_volume)::BIGINT FROM {_S}) AS total_search_volume,
       (SELECT trunc(sum(traffic_potential))::BIGINT FROM {_S}) AS total_traffic_potential,
       (SELECT arg_min(category, (-opportunity_score, category)) FROM {_S}) AS top_seo_category
"""

# Job name -> its SQL, for every job whose result SQL can state in full.
# Per developer across both stores; the mean rating is over rated apps (rating > 0).
DEVELOPER_PORTFOLIO = f"""
SELECT developer, count(*) AS apps, count(*) FILTER (WHERE platform = 'Google Play') AS play_apps,
       count(*) FILTER (WHERE platform = 'App Store') AS appstore_apps, count(DISTINCT platform)::INT AS platforms,
       count(DISTINCT category) AS categories, {_rmean('CASE WHEN rating > 0 THEN rating END')} AS mean_rating,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews
FROM {_U} WHERE developer IS NOT NULL GROUP BY developer
"""

# Apps per category in 0.5-wide rating bins from 1 to 5 (the last bin closed), empty bins included.
CATEGORY_RATING_HISTOGRAM = f"""
WITH b AS (SELECT category, least(floor(rating * 2e0)::INT - 2, 7) + 1 AS bin FROM {_C} WHERE category IS NOT NULL),
     n AS (SELECT category, count(*) AS n FROM b GROUP BY category),
     k AS (SELECT (range + 1)::INT AS bin FROM range(8))
SELECT n.category, k.bin, 1e0 + (k.bin - 1) * 0.5e0 AS lower, 1e0 + k.bin * 0.5e0 AS upper,
       count(b.bin) AS apps, 100e0 * count(b.bin) / n.n AS share
FROM n CROSS JOIN k LEFT JOIN b ON b.category = n.category AND b.bin = k.bin
GROUP BY n.category, k.bin, n.n
"""

# Per segment and report date, with sums over the trailing seven calendar days.
SEGMENT_DAILY_TREND = f"""
WITH d AS (
  SELECT campaign AS segment, report_date, coalesce(sum(spend_usd), 0e0) AS spend, coalesce(sum(revenue_usd), 0e0) AS revenue
  FROM campaign_rows WHERE campaign IS NOT NULL AND report_date IS NOT NULL GROUP BY campaign, report_date),
w AS (
  SELECT *, sum(spend) OVER t AS spend_w, sum(revenue) OVER t AS revenue_w FROM d
  WINDOW t AS (PARTITION BY segment ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT segment, report_date, spend, revenue, {_ratio('revenue', 'spend')} AS roas, spend_w / 7e0 AS spend_7d_avg,
       revenue_w / 7e0 AS revenue_7d_avg, {_ratio('revenue_w', 'spend_w')} AS roas_7d
FROM w
"""

# The funnel per channel and region, read from the end of the trimmed, lower-cased campaign name
# (theme_channel_region_NN); names that do not fit form one row with a null channel and region.
_CAMPAIGN_TAIL = "_([^_]+)_([^_]+)_[0-9]+$"
_CHANNEL_REGION_TOTALS = f"""
SELECT channel, region, count(DISTINCT name) AS campaigns, coalesce(sum(spend_usd), 0e0) AS total_spend,
       coalesce(sum(impressions), 0)::BIGINT AS total_impressions, coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
       coalesce(sum(installs), 0)::BIGINT AS total_installs, coalesce(sum(signups), 0)::BIGINT AS total_signups,
       coalesce(sum(first_purchase), 0)::BIGINT AS total_first_purchases,
       coalesce(sum(repeat_purchase), 0)::BIGINT AS total_repeat_purchases, coalesce(sum(revenue_usd), 0e0) AS total_revenue
FROM (SELECT *, CASE WHEN regexp_matches(name, '{_CAMPAIGN_TAIL}') THEN regexp_extract(name, '{_CAMPAIGN_TAIL}', 1) END AS channel,
             CASE WHEN regexp_matches(name, '{_CAMPAIGN_TAIL}') THEN regexp_extract(name, '{_CAMPAIGN_TAIL}', 2) END AS region
      FROM (SELECT *, lower(trim(campaign)) AS name FROM campaign_rows WHERE campaign IS NOT NULL))
GROUP BY channel, region
"""
CHANNEL_REGION_FUNNEL = f"""
SELECT channel, region, campaigns, total_spend, total_impressions, total_clicks, total_installs, total_signups,
       total_first_purchases, total_repeat_purchases, total_revenue, ctr, install_rate, signup_rate, first_purchase_rate,
       repeat_purchase_rate, cac, roas, ltv AS estimated_ltv, ltv_cac_ratio
FROM ({_funnel_metrics(_CHANNEL_REGION_TOTALS)})
"""

# Per search term and country over responses reduced to one row per response_id.
SEARCH_TERM_COVERAGE = """
WITH r AS (SELECT DISTINCT ON (response_id) response_id, search_term, country, results FROM appstore_responses),
s AS (SELECT search_term, country, count(*) AS responses,
             count(*) FILTER (WHERE coalesce(len(results), 0) = 0) AS empty_responses,
             coalesce(sum(len(results)), 0)::BIGINT AS results
      FROM r GROUP BY search_term, country),
a AS (SELECT search_term, country, count(DISTINCT t.trackId) AS distinct_apps
      FROM (SELECT search_term, country, unnest(results) AS t FROM r) GROUP BY search_term, country)
SELECT s.search_term, s.country, s.responses, s.empty_responses, 100e0 * s.empty_responses / s.responses AS empty_share,
       s.results, coalesce(a.distinct_apps, 0) AS distinct_apps
FROM s LEFT JOIN a ON s.search_term IS NOT DISTINCT FROM a.search_term AND s.country IS NOT DISTINCT FROM a.country
"""

# ---- searches of the second store ------------------------------------------

# Saved responses, each once, and their results with the place of each.
_SEARCHES = "(SELECT DISTINCT ON (response_id) * FROM appstore_responses)"
_LISTED = f"""(SELECT response_id, search_term, country, fetched_at, pos, results[pos] AS r
    FROM (SELECT *, unnest(range(1, len(results) + 1)) AS pos FROM {_SEARCHES}))"""

COMPETING_APPS = f"""
WITH listed AS (SELECT DISTINCT response_id, r.trackId AS app FROM {_LISTED} WHERE r.trackId IS NOT NULL),
pairs AS (SELECT a.app, b.app AS rival, count(*) AS shared FROM listed a JOIN listed b USING (response_id) WHERE a.app <> b.app GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app ORDER BY shared DESC, rival) AS rank FROM pairs)
SELECT app AS track_id, rank::INT AS rank, rival AS rival_id, shared AS shared_responses, 100e0 * shared / responses AS share_pct
FROM ranked JOIN (SELECT app, count(*) AS responses FROM listed GROUP BY app) USING (app) WHERE rank <= 5
"""

SEARCH_RANK_CHANGES = f"""
WITH ordered AS (
    SELECT search_term, country, response_id, fetched_at,
           lag(response_id) OVER (PARTITION BY search_term, country ORDER BY fetched_at, response_id) AS before
    FROM {_SEARCHES} WHERE results IS NOT NULL),
ranks AS (SELECT response_id, r.trackId AS track_id, min(pos)::INT AS rank FROM {_LISTED} WHERE r.trackId IS NOT NULL GROUP BY ALL),
now AS (SELECT o.response_id, track_id, rank FROM ordered o JOIN ranks USING (response_id) WHERE before IS NOT NULL),
earlier AS (SELECT o.response_id, track_id, rank AS previous_rank FROM ordered o JOIN ranks r ON r.response_id = o.before)
SELECT search_term, country, response_id, fetched_at, track_id, rank, previous_rank, previous_rank - rank AS rank_change,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'gone' WHEN rank < previous_rank THEN 'up'
            WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM now FULL JOIN earlier USING (response_id, track_id) JOIN ordered USING (response_id)
"""


def _newest(field: str) -> str:
    return f"arg_max(r.{field}, (fetched_at, response_id, -pos)) FILTER (WHERE r.{field} IS NOT NULL)"


# The record that the streamed app catalog must hold in the end, from all responses at once.
APP_CATALOG = f"""
SELECT r.trackId AS track_id, {_newest('trackName')} AS track_name, {_newest('primaryGenreName')} AS primary_genre_name,
       {_newest('averageUserRating')} AS average_user_rating, {_newest('userRatingCount')} AS user_rating_count,
       {_newest('price')} AS price, {_newest('artistName')} AS artist_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {_LISTED} WHERE r.trackId IS NOT NULL GROUP BY r.trackId
"""


def _name(e: str) -> str:
    return f"nullif(lower(trim(regexp_replace({e}, '\\s+', ' ', 'g'))), '')"


MATCH_APPS_ACROSS_STORES = f"""
WITH play AS (SELECT {_name('app')} AS name_key, {_name('developer')} AS developer, rating, reviews FROM ({CLEAN_PLAY_CATALOG_UNIFIED})),
store AS (SELECT {_name('r.trackName')} AS name_key, {_name('r.artistName')} AS developer, r.trackId AS id,
                 nullif(r.averageUserRating, 0) AS rating, r.userRatingCount AS reviews FROM {_LISTED} WHERE r.trackId IS NOT NULL),
p AS (SELECT name_key, count(*) AS play_listings, max(rating) AS play_rating, max(reviews) AS play_reviews FROM play GROUP BY 1),
s AS (SELECT name_key, count(DISTINCT id) AS appstore_apps, max(rating) AS appstore_rating, max(reviews) AS appstore_reviews FROM store GROUP BY 1)
SELECT name_key, play_listings, appstore_apps,
       EXISTS (SELECT 1 FROM play JOIN store USING (name_key, developer) WHERE play.name_key = p.name_key) AS same_developer,
       play_rating, appstore_rating, appstore_rating - play_rating AS rating_gap, play_reviews, appstore_reviews
FROM p JOIN s USING (name_key)
"""

_FAILURES = {
    "rating": (f"{_rating('rating')} NOT BETWEEN 1 AND 5 OR {_rating('rating')} IS NULL", "row dropped"),
    "reviews": (f"{_reviews('reviews')} IS NULL", "value lost"),
    "size": (f"{_size_store('size')} IS NULL AND size <> 'Varies with device'", "value lost"),
    "installs": (f"{_installs_store('installs')} IS NULL", "value lost"),
    "price": (_num("replace(price, '$', '')") + " IS NULL", "read as free"),
    "last_updated": (f"{_updated('last_updated')} IS NULL", "value lost"),
}
CATALOG_READ_FAILURES = "WITH d AS (SELECT DISTINCT * FROM play_apps)" + " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS affected_rows, '{effect}' AS effect
FROM d WHERE {column} <> 'NaN' AND ({fails}) GROUP BY 2"""
    for column, (fails, effect) in _FAILURES.items()
)

# ---- campaign money --------------------------------------------------------

CAMPAIGN_LEDGER = """
WITH firsts AS (SELECT * EXCLUDE (row_id), min(row_id) AS row_id FROM campaign_rows GROUP BY ALL),
told AS (SELECT *, row_id IN (SELECT row_id FROM firsts) AS kept FROM campaign_rows)
SELECT source_file, count(*) AS rows_received, count(*) FILTER (WHERE kept) AS rows_kept, count(*) FILTER (WHERE NOT kept) AS rows_copied,
       coalesce(sum(spend_usd), 0e0) AS spend_received, coalesce(sum(spend_usd) FILTER (WHERE kept), 0e0) AS spend_kept,
       coalesce(sum(revenue_usd), 0e0) AS revenue_received, coalesce(sum(revenue_usd) FILTER (WHERE kept), 0e0) AS revenue_kept
FROM told GROUP BY source_file
"""

FORECAST_CAMPAIGN_REVENUE = """
WITH target AS (SELECT date_trunc('month', max(report_date))::DATE AS month FROM campaign_rows),
monthly AS (SELECT campaign, date_trunc('month', report_date)::DATE AS month, coalesce(sum(revenue_usd), 0e0) AS revenue
            FROM campaign_rows WHERE campaign IS NOT NULL GROUP BY ALL),
past AS (SELECT campaign, sum(ln(1 + greatest(revenue, 0))) / date_diff('month', min(m.month), any_value(t.month)) AS typical
         FROM monthly m JOIN target t ON m.month < t.month GROUP BY campaign)
SELECT campaign, t.month AS target_month,
       coalesce((SELECT revenue FROM monthly m WHERE m.campaign = p.campaign AND m.month = t.month - INTERVAL 1 MONTH), 0e0) AS last_month_revenue,
       coalesce((SELECT revenue FROM monthly m WHERE m.campaign = p.campaign AND m.month = t.month), 0e0) AS actual_revenue,
       exp(typical) - 1 AS forecast_revenue
FROM past p, target t
"""

# ---- single customers and users --------------------------------------------


def _stage(number: int, event: str) -> str:
    """The first ``event`` later than the stage before, per user who reached that."""
    return f"""s{number} AS (SELECT user_id, min(ts) AS reached FROM events JOIN s{number - 1} USING (user_id)
    WHERE event_type = '{event}' AND ts > reached GROUP BY user_id)"""


USER_JOURNEYS = f"""
WITH s1 AS (SELECT user_id, min(ts) AS reached FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
{_stage(2, 'click')}, {_stage(3, 'signup')}, {_stage(4, 'purchase')}, {_stage(5, 'purchase')}
SELECT user_id, s1.reached AS viewed_at, s2.reached AS clicked_at, s3.reached AS signed_up_at, s4.reached AS purchased_at, s5.reached AS repeated_at,
       (1 + (s2.reached IS NOT NULL)::INT + (s3.reached IS NOT NULL)::INT + (s4.reached IS NOT NULL)::INT + (s5.reached IS NOT NULL)::INT)::INT AS stages
FROM s1 LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) LEFT JOIN s4 USING (user_id) LEFT JOIN s5 USING (user_id)
"""

CUSTOMER_COHORT_VALUE = """
WITH o AS (SELECT o_custkey AS c, date_trunc('month', o_orderdate)::DATE AS month, o_totalprice AS price,
                  row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS nth
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT c, min(month) AS cohort, min(month) FILTER (WHERE nth = 2) AS again FROM o GROUP BY c),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS since FROM sizes),
f AS (SELECT g.cohort, customers, since, count(DISTINCT o.c) AS active, coalesce(sum(price), 0e0) AS revenue
      FROM grid g LEFT JOIN (o JOIN c USING (c)) ON c.cohort = g.cohort AND o.month = g.cohort + to_months(since::INT) GROUP BY ALL)
SELECT cohort AS cohort_month, since::INT AS months_since, customers, active AS active_customers, 100e0 * active / customers AS retention_pct,
       100e0 * (SELECT count(*) FROM c WHERE c.cohort = f.cohort AND c.again <= f.cohort + to_months(since::INT)) / customers AS repeat_pct,
       revenue, sum(revenue) OVER (PARTITION BY cohort ORDER BY since) / customers AS value_per_customer
FROM f
"""

ATTRIBUTE_REVENUE = """
WITH e AS (SELECT row_number() OVER () AS id, user_id AS u, ts, event_type AS kind, value, try_cast(json_extract_string(props, '$.k') AS BIGINT) AS k
           FROM (SELECT DISTINCT * FROM events) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT * FROM e WHERE kind IN ('view', 'click') AND k IS NOT NULL),
s AS (SELECT * FROM e WHERE kind = 'purchase' AND value IS NOT NULL),
led AS (SELECT s.id, t.k, s.value, count(*) OVER (PARTITION BY s.id) AS n, t.ts = max(t.ts) OVER (PARTITION BY s.id) AS latest
        FROM s JOIN t ON s.u = t.u AND t.ts < s.ts AND s.ts <= t.ts + INTERVAL 7 DAY),
shares AS (SELECT *, count(*) FILTER (WHERE latest) OVER (PARTITION BY id) AS tied FROM led),
won AS (SELECT k, count(DISTINCT id) AS purchases, sum(value / n) AS shared, coalesce(sum(value / tied) FILTER (WHERE latest), 0e0) AS last FROM shares GROUP BY k)
SELECT t.k AS campaign, count(*) AS touches, coalesce(any_value(purchases), 0) AS purchases,
       coalesce(any_value(shared), 0e0) AS shared_revenue, coalesce(any_value(last), 0e0) AS last_touch_revenue
FROM t LEFT JOIN won ON t.k = won.k GROUP BY t.k
UNION ALL
SELECT NULL, 0, count(*), coalesce(sum(value), 0e0), coalesce(sum(value), 0e0) FROM s WHERE id NOT IN (SELECT id FROM led)
"""

# The common price of the last dollar is found by halving its range a hundred times.
PLAN_CAMPAIGN_BUDGET = """
WITH RECURSIVE d AS (SELECT campaign, report_date, coalesce(sum(spend_usd), 0e0) AS s, coalesce(sum(revenue_usd), 0e0) AS r
                     FROM campaign_rows WHERE campaign IS NOT NULL GROUP BY ALL),
f AS (SELECT campaign, regr_slope(ln(r), ln(s)) AS slope, count(*) AS days, min(s) < max(s) AS varied
      FROM (SELECT * FROM d WHERE s > 0 AND r > 0 AND report_date IS NOT NULL) GROUP BY campaign),
c AS MATERIALIZED (SELECT campaign, sum(s) AS s, sum(r) AS r, any_value(CASE WHEN days >= 10 AND varied THEN slope END) AS e
                   FROM d LEFT JOIN f USING (campaign) GROUP BY campaign),
m AS MATERIALIZED (SELECT *, ln(r * e / s) AS y FROM (SELECT * FROM c WHERE e > 0 AND e < 1 AND s > 0 AND r > 0)),
b AS (SELECT 0 AS i, (SELECT min(y) - 1 FROM m) AS low, (SELECT max(y) + 1 FROM m) AS high
      UNION ALL
      SELECT i + 1, CASE WHEN more THEN mid ELSE low END, CASE WHEN more THEN high ELSE mid END
      FROM (SELECT i, low, high, (low + high) / 2 AS mid, sum(s * exp(greatest(-ln(2), least(ln(2), (y - (low + high) / 2) / (1 - e))))) >= sum(s) AS more
            FROM b, m WHERE i < 100 GROUP BY i, low, high)),
x AS (SELECT campaign, exp(greatest(-ln(2), least(ln(2), (y - low) / (1 - e)))) AS times FROM m, b WHERE i = 100)
SELECT campaign, s AS spend, r AS revenue, e AS elasticity, s * coalesce(times, 1) AS recommended_spend, CASE WHEN times IS NULL THEN r ELSE r * pow(times, e) END AS expected_revenue
FROM c LEFT JOIN x USING (campaign)
"""

CUSTOMERS_TO_WIN_BACK = """
WITH o AS (SELECT o_custkey AS k, o_orderdate::DATE AS day, o_totalprice AS price FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
gaps AS (SELECT k, max(day - before) AS longest FROM (SELECT k, day, lag(day) OVER (PARTITION BY k ORDER BY day) AS before FROM (SELECT DISTINCT k, day FROM o)) GROUP BY k),
worth AS (SELECT k, max(day) AS last, count(*) AS orders, coalesce(sum(price), 0e0) AS revenue FROM o GROUP BY k)
SELECT k AS custkey, c_name AS name, c_mktsegment AS market_segment, last AS last_order_date, ((SELECT max(day) FROM o) - last)::INT AS days_away,
       longest::INT AS longest_gap_days, orders, revenue
FROM worth JOIN gaps USING (k) LEFT JOIN customer ON c_custkey = k WHERE (SELECT max(day) FROM o) - last > longest
"""

_MONEY = ("impressions", "clicks", "installs", "signups", "first_purchase", "revenue_usd")
EXPLAIN_REVENUE_CHANGES = f"""
WITH m AS (SELECT campaign, date_trunc('month', report_date)::DATE AS month, {', '.join(f'coalesce(sum({c}), 0)::DOUBLE AS {c}' for c in _MONEY)}
           FROM campaign_rows WHERE campaign IS NOT NULL GROUP BY ALL),
pairs AS (SELECT coalesce(a.campaign, b.campaign) AS campaign, coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month,
                 {', '.join(f'coalesce(a.{c}, 0e0) AS {c}, coalesce(b.{c}, 0e0) AS old_{c}' for c in _MONEY)}
          FROM m a FULL JOIN m b ON a.campaign = b.campaign AND a.month = b.month + INTERVAL 1 MONTH),
w AS (SELECT *, revenue_usd - old_revenue_usd AS change,
             CASE WHEN {' AND '.join(f'{c} > 0 AND old_{c} > 0' for c in _MONEY)}
                  THEN CASE WHEN revenue_usd = old_revenue_usd THEN revenue_usd ELSE (revenue_usd - old_revenue_usd) / ln(revenue_usd / old_revenue_usd) END END AS weight
      FROM pairs WHERE month > (SELECT date_trunc('month', min(report_date)) FROM campaign_rows) AND month <= (SELECT max(report_date) FROM campaign_rows))
SELECT campaign, month, revenue_usd AS revenue, old_revenue_usd AS previous_revenue, change,
       CASE WHEN weight IS NOT NULL THEN weight * ln(impressions / old_impressions) END AS impressions_effect,
       {', '.join(f'CASE WHEN weight IS NOT NULL THEN weight * ln(({b} / {a}) / (old_{b} / old_{a})) END AS {name}_effect'
                  for a, b, name in zip(_MONEY, _MONEY[1:], ('click', 'install', 'signup', 'purchase', 'value')))}
FROM w
"""

PUBLISHER_SEARCH_SHARE = f"""
WITH e AS (SELECT country, search_term, date_trunc('month', fetched_at)::DATE AS month, pos, r.trackId AS id, coalesce(r.artistName, c.artist_name) AS publisher,
                  CASE WHEN pos <= 10 THEN [28, 15, 11, 8, 7, 5, 4, 3, 2, 2][pos] WHEN pos <= 20 THEN 1 ELSE 0.5e0 END AS clicks
           FROM {_LISTED} LEFT JOIN ({APP_CATALOG}) c ON c.track_id = r.trackId)
SELECT country, search_term, month, publisher, count(DISTINCT id) AS apps, min(pos)::INT AS best_position,
       100e0 * sum(clicks) / any_value(total) AS share_pct
FROM e JOIN (SELECT country, search_term, month, sum(clicks) AS total FROM e GROUP BY ALL) USING (country, search_term, month) GROUP BY ALL
"""

SQL_BY_JOB = {
    "dedup_rows": DEDUP_ROWS,
    "filter_valid_rating": FILTER_VALID_RATING,
    "clean_size_store": CLEAN_SIZE_STORE,
    "clean_size_unified": CLEAN_SIZE_UNIFIED,
    "clean_installs": CLEAN_INSTALLS,
    "clean_price": CLEAN_PRICE,
    "clean_reviews": CLEAN_REVIEWS,
    "clean_updated": CLEAN_UPDATED,
    "clean_play_catalog": CLEAN_PLAY_CATALOG,
    "clean_play_catalog_unified": CLEAN_PLAY_CATALOG_UNIFIED,
    "export_clean_catalog_csv": CLEAN_PLAY_CATALOG,
    "flatten_appstore_responses": FLATTEN_APPSTORE_RESPONSES,
    "profile_missing": PROFILE_MISSING,
    "profile_duplicates": PROFILE_DUPLICATES,
    "profile_columns": PROFILE_COLUMNS,
    "category_counts": CATEGORY_COUNTS,
    "category_ratings": CATEGORY_RATINGS,
    "rating_review_stats": RATING_REVIEW_STATS,
    "rating_distribution": RATING_DISTRIBUTION,
    "free_paid_split": FREE_PAID_SPLIT,
    "price_bands_store": PRICE_BANDS_STORE,
    "size_stats": SIZE_STATS,
    "size_bands": SIZE_BANDS,
    "category_summary": CATEGORY_SUMMARY,
    "pricing_summary": PRICING_SUMMARY,
    "quality_summary": QUALITY_SUMMARY,
    "engagement_size_summary": ENGAGEMENT_SIZE_SUMMARY,
    "top_rated_categories": TOP_RATED_CATEGORIES,
    "catalog_histograms": CATALOG_HISTOGRAMS,
    "store_catalog_report": STORE_CATALOG_REPORT,
    "unify_catalogs": UNIFY_CATALOGS,
    "unify_catalogs_store": UNIFY_CATALOGS_STORE,
    "app_engagement_score": APP_ENGAGEMENT_SCORE,
    "platform_distribution": PLATFORM_DISTRIBUTION,
    "platform_ratings": PLATFORM_RATINGS,
    "platform_prices": PLATFORM_PRICES,
    "platform_profile": PLATFORM_PROFILE,
    "category_performance": CATEGORY_PERFORMANCE,
    "market_opportunities": MARKET_OPPORTUNITIES,
    "type_distribution": TYPE_DISTRIBUTION,
    "paid_apps_banded": PAID_APPS_BANDED,
    "price_bands_unified": PRICE_BANDS_UNIFIED,
    "category_paid_prices": CATEGORY_PAID_PRICES,
    "high_performers": HIGH_PERFORMERS,
    "high_performer_profile": HIGH_PERFORMER_PROFILE,
    "high_performer_categories": HIGH_PERFORMER_CATEGORIES,
    "market_summary": MARKET_SUMMARY,
    "rating_crosstab": RATING_CROSSTAB,
    "top_reviewed_apps": TOP_REVIEWED_APPS,
    "top_rated_apps": TOP_RATED_APPS,
    "top_categories_per_platform": TOP_CATEGORIES_PER_PLATFORM,
    "top_engagement_categories": TOP_ENGAGEMENT_CATEGORIES,
    "size_histogram_trimmed": SIZE_HISTOGRAM_TRIMMED,
    "rating_box_by_platform": RATING_BOX_BY_PLATFORM,
    "price_box_by_category": PRICE_BOX_BY_CATEGORY,
    "paid_price_stats": PAID_PRICE_STATS,
    "market_report": MARKET_REPORT,
    "conform_funnel_columns": CONFORM_FUNNEL_COLUMNS,
    "conform_seo_columns": CONFORM_SEO_COLUMNS,
    "funnel_totals": FUNNEL_TOTALS,
    "funnel_metrics": FUNNEL_METRICS,
    "campaign_metrics_by_file": CAMPAIGN_METRICS_BY_FILE,
    "funnel_averages": FUNNEL_AVERAGES,
    "funnel_kpi_summary": FUNNEL_KPI_SUMMARY,
    "funnel_metric_matrix": FUNNEL_METRIC_MATRIX,
    "segments_by_roas": SEGMENTS_BY_ROAS,
    "segments_by_ltv_cac": SEGMENTS_BY_LTV_CAC,
    "best_worst_segment": BEST_WORST_SEGMENT,
    "segments_by_profit": SEGMENTS_BY_PROFIT,
    "seo_totals": SEO_TOTALS,
    "seo_metrics": SEO_METRICS,
    "seo_underperformers": SEO_UNDERPERFORMERS,
    "seo_summary": SEO_SUMMARY,
    "top_seo_opportunities": TOP_SEO_OPPORTUNITIES,
    "traffic_potential_share": TRAFFIC_POTENTIAL_SHARE,
    "campaign_report": CAMPAIGN_REPORT,
    "developer_portfolio": DEVELOPER_PORTFOLIO,
    "category_rating_histogram": CATEGORY_RATING_HISTOGRAM,
    "segment_daily_trend": SEGMENT_DAILY_TREND,
    "search_term_coverage": SEARCH_TERM_COVERAGE,
    "channel_region_funnel": CHANNEL_REGION_FUNNEL,
    "conform_play_apps": CONFORM_PLAY_APPS,
    "conform_appstore_apps": CONFORM_APPSTORE_APPS,
    "competing_apps": COMPETING_APPS,
    "search_rank_changes": SEARCH_RANK_CHANGES,
    "match_apps_across_stores": MATCH_APPS_ACROSS_STORES,
    "catalog_read_failures": CATALOG_READ_FAILURES,
    "load_campaign_ledger": CAMPAIGN_LEDGER,
    "forecast_campaign_revenue": FORECAST_CAMPAIGN_REVENUE,
    "user_journeys": USER_JOURNEYS,
    "customer_cohort_value": CUSTOMER_COHORT_VALUE,
    "customers_to_win_back": CUSTOMERS_TO_WIN_BACK,
    "explain_revenue_changes": EXPLAIN_REVENUE_CHANGES,
    "publisher_search_share": PUBLISHER_SEARCH_SHARE,
    "attribute_revenue": ATTRIBUTE_REVENUE,
    "plan_campaign_budget": PLAN_CAMPAIGN_BUDGET,
}
