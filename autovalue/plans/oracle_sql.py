"""Plain SQL statements of the named queries, in DuckDB's dialect.

Each constant states in plain SQL what the query of the same name returns
over the input tables (registered as views under their own names), for the
default run date 2018-09-17.  The tests run them in DuckDB and compare with
the Spark results.  Half-to-even rounding is written out on scaled
integers, since it must be exact.
"""

from __future__ import annotations


def half_even(numerator: str, denominator: str) -> str:
    """``numerator / denominator`` (integers, denominator > 0) rounded half to even."""
    n, d = f"({numerator})", f"({denominator})"
    return (
        f"(sign({n}) * (abs({n}) // {d} + CASE WHEN 2 * (abs({n}) % {d}) > {d} "
        f"OR (2 * (abs({n}) % {d}) = {d} AND (abs({n}) // {d}) % 2 = 1) THEN 1 ELSE 0 END))"
    )


def rescale(expr: str, scale: int, to: int, precision: int = 18) -> str:
    """A decimal ``expr`` with ``scale`` places rounded half to even to ``to`` places."""
    n = f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"
    k = half_even(n, str(10 ** (scale - to)))
    return f"CAST(CAST({k} AS DECIMAL(38,0)) * {1 / 10 ** to if to else 1:.{to}f} AS DECIMAL({precision},{to}))"


def strict_mean(column: str, scale: int, to: int = 2, precision: int = 12) -> str:
    """Exact mean half to even; NULL when any value of the group is NULL."""
    n = f"SUM(CAST({column} * {10 ** scale} AS HUGEINT))"
    d = f"COUNT(*) * {10 ** (scale - to)}"
    return (
        f"CASE WHEN COUNT({column}) = COUNT(*) THEN "
        f"CAST(CAST({half_even(n, d)} AS DECIMAL(38,0)) * {1 / 10 ** to:.{to}f} AS DECIMAL({precision},{to})) END"
    )


def age_years(later: str, earlier: str) -> str:
    """Days from ``earlier`` to ``later`` over 365, half to even at 2 places."""
    days = f"CAST(datediff('day', {earlier}, {later}) AS HUGEINT)"
    return f"CAST(CAST({half_even(days + ' * 100', '365')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))"


LISTING_COLS = (
    "car_platform, id_che300, brand, series, model_year, model_name, model_price, color, auto, "
    "location, province, regional, regDate, update_time, user_years, mile, quotes"
)
COMPARABLE_COLS = (
    "id_che300, car_platform, brand, series, model_year, model_name, model_price, color, auto, "
    "location, province, regional, regDate, update_time, user_years, mile, quotes, quotes_p"
)

_QUOTES_P = (
    "CASE WHEN model_price IS NULL OR quotes IS NULL OR model_price = 0 THEN NULL ELSE "
    "CAST(CAST(" + half_even(
        "CAST(quotes * 100 AS HUGEINT) * 100 * sign(CAST(model_price * 100 AS HUGEINT))",
        "abs(CAST(model_price * 100 AS HUGEINT))",
    ) + " AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END"
)

LISTING_RETENTION = f"SELECT {LISTING_COLS}, {_QUOTES_P} AS quotes_p FROM listings"

_RULES = {
    "retention": "quotes_p > 0.05 AND quotes_p < 0.95",
    "age": "user_years > 0 AND user_years < 10",
    "mileage": "mile > 0 AND mile < 50",
    "recency": "update_time >= TIMESTAMP '2017-10-01 00:00:00'",
    "model_year": (
        "year(regDate) - (CASE WHEN regexp_full_match(model_year, '[+-]?[0-9]+') "
        "THEN TRY_CAST(model_year AS DECIMAL(38,0)) END) >= -2"
    ),
}

CLEAN_LISTINGS = (
    f"SELECT * FROM ({LISTING_RETENTION}) r WHERE "
    + " AND ".join(f"COALESCE({rule}, false)" for rule in _RULES.values())
)

LISTING_REJECTS = (
    f"SELECT * FROM (SELECT *, CASE "
    + " ".join(f"WHEN NOT COALESCE({rule}, false) THEN '{name}'" for name, rule in _RULES.items())
    + f" END AS reject_reason FROM ({LISTING_RETENTION}) r) x WHERE reject_reason IS NOT NULL"
)

STREAMING_CLEAN_LISTINGS = CLEAN_LISTINGS

SERIES_COUNTS = f"SELECT series, COUNT(*) AS count_s FROM ({CLEAN_LISTINGS}) c GROUP BY series"
STREAMING_SERIES_COUNTS = SERIES_COUNTS

TRACKED_MODEL_IDS = "SELECT DISTINCT id_che300 FROM project_config"

EXACT_COMPARABLES = (
    f"SELECT * FROM ({CLEAN_LISTINGS}) c WHERE id_che300 IN (SELECT id_che300 FROM project_config)"
)

TRIM_COUNTS = (
    f"SELECT model_name, series, auto, COUNT(*) AS cou FROM ({EXACT_COMPARABLES}) e "
    "GROUP BY model_name, series, auto"
)

THIN_TRIM_GROUPS = f"SELECT * FROM ({TRIM_COUNTS}) t WHERE cou < 800"

WIDENED_LISTINGS = (
    f"SELECT c.* FROM ({CLEAN_LISTINGS}) c JOIN ({THIN_TRIM_GROUPS}) g "
    "ON c.series = g.series AND c.auto = g.auto AND c.model_year = substr(g.model_name, 1, 4)"
)

COMPARABLES = (
    f"SELECT {COMPARABLE_COLS} FROM ({EXACT_COMPARABLES}) e "
    f"UNION ALL SELECT {COMPARABLE_COLS} FROM ({WIDENED_LISTINGS}) w"
)
MARKET_REPORT = COMPARABLES
COMPARABLES_CSV_EXPORT = COMPARABLES

COMPARABLES_DEDUPED = (
    f"SELECT {COMPARABLE_COLS} FROM ({CLEAN_LISTINGS}) c "
    "WHERE id_che300 IN (SELECT id_che300 FROM project_config) "
    f"OR EXISTS (SELECT 1 FROM ({THIN_TRIM_GROUPS}) g WHERE c.series = g.series AND c.auto = g.auto "
    "AND c.model_year = substr(g.model_name, 1, 4))"
)

TRACKED_SERIES = f"SELECT DISTINCT series FROM ({TRIM_COUNTS}) t"

TRACKED_SERIES_LISTINGS = (
    f"SELECT * FROM ({CLEAN_LISTINGS}) c "
    f"WHERE EXISTS (SELECT 1 FROM ({TRACKED_SERIES}) s WHERE c.series IS NOT DISTINCT FROM s.series)"
)

PROVINCE_SUPPLY = (
    f"SELECT brand, series, province, COUNT(*) AS count_n FROM ({TRACKED_SERIES_LISTINGS}) l "
    "GROUP BY brand, series, province"
)
STREAMING_PROVINCE_SUPPLY = PROVINCE_SUPPLY

WIDENING_SHARED_KEYS = (
    "WITH k AS (SELECT series, auto, substr(model_name, 1, 4) AS model_year, COUNT(*) AS thin_groups "
    f"FROM ({THIN_TRIM_GROUPS}) g GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2) "
    "SELECT k.series, k.auto, k.model_year, k.thin_groups, "
    f"(SELECT COUNT(*) FROM ({CLEAN_LISTINGS}) c WHERE c.series = k.series AND c.auto = k.auto "
    "AND c.model_year = k.model_year) AS rows_per_copy FROM k"
)

TRACKED_MODEL_COVERAGE = (
    "SELECT i.id_che300, "
    f"(SELECT COUNT(*) FROM ({CLEAN_LISTINGS}) c WHERE c.id_che300 = i.id_che300) AS clean_rows "
    "FROM (SELECT DISTINCT id_che300 FROM project_config) i"
)

_BAND_INDEX = "CAST(ceil(user_years * 4 / 3) AS INTEGER)"
_BAND_LABELS = (
    "['(0,0.75]', '(0.75,1.5]', '(1.5,2.25]', '(2.25,3]', '(3,3.75]', '(3.75,4.5]', '(4.5,5.25]', "
    "'(5.25,6]', '(6,6.75]', '(6.75,7.5]', '(7.5,8.25]', '(8.25,9]', '(9,9.75]', '(9.75,10]']"
)
_BAND = f"CASE WHEN user_years > 0 AND user_years <= 10 THEN {_BAND_LABELS}[{_BAND_INDEX}] END"

LISTING_AGE_BANDS = f"SELECT *, {_BAND} AS user_years_d FROM ({COMPARABLES}) c"

RETENTION_BY_AGE_BAND = (
    f"SELECT series, user_years_d, COUNT(*) AS listings, {strict_mean('quotes_p', 2, 2, 10)} AS mean_quotes_p "
    f"FROM (SELECT *, {_BAND} AS user_years_d FROM ({CLEAN_LISTINGS}) c) b GROUP BY series, user_years_d"
)

RETENTION_CURVE_BY_SERIES = (
    f"SELECT series, user_years_d, COUNT(*) AS listings, {strict_mean('quotes_p', 2, 2, 10)} AS mean_quotes_p "
    f"FROM ({LISTING_AGE_BANDS}) b GROUP BY series, user_years_d"
)

THIN_TRIM_WIDENING_GAIN = (
    "SELECT g.model_name, g.series, g.auto, g.cou AS exact_rows, "
    f"(SELECT COUNT(*) FROM ({CLEAN_LISTINGS}) c WHERE c.series = g.series AND c.auto = g.auto "
    f"AND c.model_year = substr(g.model_name, 1, 4)) AS widened_rows FROM ({THIN_TRIM_GROUPS}) g"
)

SERIES_COMPARABLES_RAW = (
    "SELECT car_platform, id_che300, brand, series, model_name, model_price, color, auto, location, "
    "province, regional, regDate, user_years, mile, quotes FROM listings WHERE series IN "
    "(SELECT DISTINCT b.car_series1 FROM project_config a JOIN model_catalog b ON a.id_che300 = b.car_id)"
)

# Fleet --------------------------------------------------------------------

FLEET_LEDGER = (
    "SELECT a.car_id, project_name, is_sold, cost, deal_price, detection_level, operate_status "
    "FROM fleet a JOIN financials b ON a.car_id = b.car_id"
)

MAPPED_FLEET = (
    "SELECT f.car_id, f.type_name, f.belong_project, c.id_che300, c.is_future, f.is_sold, f.operate_status, "
    "f.license_reg_date, f.kilometre, f.sell_time FROM fleet f JOIN project_config c "
    "ON f.type_name = c.type_name AND f.belong_project = c.belong_project"
)

UNLISTED_PROJECTS = (
    "SELECT DISTINCT belong_project, project_name FROM fleet WHERE belong_project NOT IN "
    "(1,2,3,4,5,6,7,8,9,20,21,22,24,25,26,27,28,29,30,31,32,37,42,41,44,45,48,50,51,52)"
)

_AS_REQUEST = (
    "SELECT id_che300 AS select_model_id, license_reg_date AS select_regDate, kilometre AS select_mile, "
    "CAST(sell_time AS DATE) AS select_partition_month, car_id FROM ({m}) m WHERE {w}"
)

SOLD_COHORT = _AS_REQUEST.format(m=MAPPED_FLEET, w="is_sold = 1")
STOCK_COHORT = _AS_REQUEST.format(m=MAPPED_FLEET, w="is_sold = 0 AND operate_status = 4 AND is_future = 0")
FORWARD_COHORT = _AS_REQUEST.format(m=MAPPED_FLEET, w="is_sold = 0 AND is_future = 1")

HORIZON_REQUESTS = (
    "SELECT select_model_id, select_regDate, select_mile, "
    "CAST(DATE '2018-09-17' + CAST(31 * k AS INTEGER) AS DATE) AS select_partition_month, car_id "
    f"FROM (SELECT * FROM ({STOCK_COHORT}) s UNION ALL SELECT * FROM ({FORWARD_COHORT}) f) u, range(5) t(k)"
)

RAW_FLEET_REQUESTS = f"SELECT * FROM ({SOLD_COHORT}) s UNION ALL SELECT * FROM ({HORIZON_REQUESTS}) h"


def _modes(where: str = "true") -> str:
    return (
        "SELECT select_model_id, select_regDate AS modal_reg_date FROM ("
        "SELECT select_model_id, select_regDate, row_number() OVER (PARTITION BY select_model_id "
        "ORDER BY n DESC, select_regDate DESC NULLS LAST) AS rk FROM ("
        f"SELECT select_model_id, select_regDate, COUNT(*) AS n FROM ({RAW_FLEET_REQUESTS}) r WHERE {where} "
        "GROUP BY 1, 2) c) x WHERE rk = 1"
    )


REG_DATE_MODES = _modes()
REG_DATE_MODES_VALID = _modes("select_regDate IS NOT NULL AND select_regDate <> DATE '1899-12-31'")

_REPAIRED = (
    "SELECT r.select_model_id, CASE WHEN r.select_regDate = DATE '1899-12-31' THEN m.modal_reg_date "
    "ELSE r.select_regDate END AS select_regDate, "
    "COALESCE(r.select_partition_month, DATE '2018-09-17') AS select_partition_month, r.car_id "
    f"FROM ({RAW_FLEET_REQUESTS}) r LEFT JOIN ({REG_DATE_MODES}) m ON r.select_model_id = m.select_model_id"
)

FLEET_REQUESTS = (
    "SELECT select_model_id, select_regDate, "
    f"CAST(3 * {age_years('select_partition_month', 'select_regDate')} AS DECIMAL(10,2)) AS select_mile, "
    f"select_partition_month, car_id FROM ({_REPAIRED}) p"
)

SENTINEL_MODE_MODELS = (
    "SELECT m.select_model_id, m.modal_reg_date, "
    f"(SELECT COUNT(*) FROM ({RAW_FLEET_REQUESTS}) r WHERE r.select_model_id = m.select_model_id "
    "AND r.select_regDate = DATE '1899-12-31') AS unknown_requests "
    f"FROM ({REG_DATE_MODES}) m WHERE m.modal_reg_date IS NULL OR m.modal_reg_date = DATE '1899-12-31'"
)

UNMAPPED_FLEET_CARS = (
    "SELECT car_id, type_name, belong_project FROM fleet f WHERE NOT EXISTS (SELECT 1 FROM project_config c "
    "WHERE c.type_name = f.type_name AND c.belong_project = f.belong_project)"
)

CARS_WITHOUT_FINANCIALS = (
    f"SELECT DISTINCT car_id FROM ({FLEET_REQUESTS}) r WHERE car_id NOT IN (SELECT car_id FROM financials)"
)

CONFIG_FANOUT = (
    "SELECT type_name, belong_project, COUNT(*) AS config_rows, COUNT(DISTINCT id_che300) AS models "
    "FROM project_config GROUP BY type_name, belong_project HAVING COUNT(*) >= 2"
)

# Scoring and valuation ------------------------------------------------------


def _scores(requests: str, passthrough: str = "") -> str:
    age = age_years("r.select_partition_month", "r.select_regDate")
    share = f"CAST(p.intercept + p.per_year * ({age}) + p.per_mile * r.select_mile AS DECIMAL(20,6))"
    clamped = f"CASE WHEN {share} < 0.05 THEN 0.05 WHEN {share} > 0.95 THEN 0.95 ELSE {share} END"
    fb = rescale(f"CAST(m.model_price * ({clamped}) AS DECIMAL(30,8))", 8, 4, 12)
    return (
        "SELECT select_model_id, select_regDate, select_mile, select_partition_month, select_model_name, "
        f"select_model_price, province, fb, {rescale('CAST(fb * pm_factor AS DECIMAL(30,8))', 8, 4, 12)} AS pm"
        f"{passthrough} FROM ("
        "SELECT r.*, m.model_name AS select_model_name, m.model_price AS select_model_price, p.province, "
        f"p.pm_factor, {fb} AS fb FROM ({requests}) r JOIN model_catalog m ON r.select_model_id = m.car_id "
        "CROSS JOIN price_coefficients p) s"
    )


FLEET_SCORES = _scores(FLEET_REQUESTS, ", car_id")

_FB_PM = f"{strict_mean('fb', 4)} AS fb_price, {strict_mean('pm', 4)} AS pm_price"

VEHICLE_PRICES = (
    "SELECT car_id, select_model_id, select_model_name, select_model_price, select_regDate, "
    f"select_partition_month, select_mile, {_FB_PM} FROM ({FLEET_SCORES}) s GROUP BY ALL"
)

PROVINCE_VALUATION = (
    f"SELECT select_model_id, select_model_name, select_model_price, province, {_FB_PM} "
    f"FROM ({FLEET_SCORES}) s GROUP BY ALL"
)

FLEET_VALUATION = (
    "SELECT v.car_id, v.select_model_id, v.select_model_name, v.select_model_price, v.select_regDate, "
    "v.select_partition_month, v.select_mile, v.fb_price, v.pm_price, l.project_name, l.is_sold, l.cost, "
    "CASE WHEN l.is_sold = 0 THEN CAST(10000 * v.pm_price AS DECIMAL(14,2)) ELSE l.deal_price END AS deal_price, "
    f"l.detection_level, l.operate_status FROM ({VEHICLE_PRICES}) v JOIN ({FLEET_LEDGER}) l ON v.car_id = l.car_id"
)
FLEET_REPORT = FLEET_VALUATION

FLEET_VALUATION_HISTORY = f"SELECT *, DATE '2018-09-17' AS add_date FROM ({FLEET_VALUATION}) v"

SOLD_PRICE_BACKTEST = (
    "SELECT project_name, COUNT(*) AS cars, "
    f"{strict_mean('abs(err)', 2, 2, 18)} AS mean_abs_error, {strict_mean('err', 2, 2, 18)} AS mean_error FROM ("
    "SELECT project_name, CAST(10000 * pm_price - deal_price AS DECIMAL(18,2)) AS err "
    f"FROM ({FLEET_VALUATION}) v WHERE is_sold = 1 AND pm_price IS NOT NULL AND deal_price IS NOT NULL) e "
    "GROUP BY project_name"
)

SCENARIO_COHORT = (
    "SELECT id_che300 AS select_model_id, DATE '2018-07-01' AS select_regDate, "
    "CAST(NULL AS DECIMAL(8,2)) AS select_mile, DATE '2019-07-01' AS select_partition_month "
    "FROM project_config WHERE is_future = 2"
)

SCENARIO_REQUESTS = (
    "SELECT select_model_id, select_regDate, "
    f"CAST(4 * {age_years('d', 'select_regDate')} AS DECIMAL(10,2)) AS select_mile, d AS select_partition_month "
    f"FROM ({SCENARIO_COHORT}) c, (SELECT CAST(a + CAST(31 * k AS INTEGER) AS DATE) AS d "
    "FROM (VALUES (DATE '2019-07-02'), (DATE '2020-07-02')) t(a), range(-2, 3) s(k)) dates"
)

SCENARIO_SCORES = _scores(SCENARIO_REQUESTS)

SCENARIO_VALUATION = (
    "SELECT select_model_id, select_model_name, select_model_price, select_regDate, "
    f"strftime(select_partition_month, '%Y') AS select_partition_month, {_FB_PM}, "
    f"DATE '2018-09-17' AS add_date FROM ({SCENARIO_SCORES}) s "
    "GROUP BY select_model_id, select_model_name, select_model_price, select_regDate, "
    "strftime(select_partition_month, '%Y')"
)
SCENARIO_REPORT = SCENARIO_VALUATION

ADHOC_SCORES = _scores("SELECT * FROM adhoc_requests")

ADHOC_VALUATION = (
    "SELECT select_model_name, select_model_price, select_regDate, select_partition_month, "
    f"{_FB_PM}, DATE '2018-09-17' AS add_date FROM ({ADHOC_SCORES}) s "
    "GROUP BY select_model_name, select_model_price, select_regDate, select_partition_month"
)
ADHOC_REPORT = ADHOC_VALUATION

ADHOC_REQUESTS_CSV = "SELECT select_model_id, select_regDate, select_mile, select_partition_month FROM adhoc_requests"

_LISTED = "car_platform, location, regDate, update_time, mile, quotes"

STOCK_PRICE_EVIDENCE = (
    "SELECT car_id, select_model_id, select_regDate, CAST(position AS INTEGER) AS position, "
    f"CAST(days_apart AS INTEGER) AS days_apart, {_LISTED} FROM (SELECT *, row_number() OVER ("
    "PARTITION BY car_id, select_model_id, select_regDate ORDER BY days_apart, update_time DESC, quotes, mile, "
    "regDate DESC, car_platform, location) AS position FROM (SELECT r.*, l.*, "
    "abs(datediff('day', l.regDate, r.select_regDate)) AS days_apart FROM ("
    f"SELECT DISTINCT q.car_id, q.select_model_id, q.select_regDate FROM ({FLEET_REQUESTS}) q "
    "JOIN fleet f ON f.car_id = q.car_id WHERE f.is_sold = 0 AND q.select_regDate <> DATE '1899-12-31') r "
    f"JOIN (SELECT DISTINCT id_che300, {_LISTED} FROM ({CLEAN_LISTINGS}) c) l ON l.id_che300 = r.select_model_id) x) y "
    "WHERE position <= 10"
)

_PEERS = f"SELECT *, {_BAND} AS user_years_d FROM ({CLEAN_LISTINGS}) c WHERE id_che300 IS NOT NULL"
_PLACE = "MIN(CASE WHEN place = (CAST({} AS BIGINT) * peers + 3) // 4 THEN quotes_p END)"

LISTING_PRICE_OUTLIERS = (
    "SELECT b.*, peers, q1, q3, CASE WHEN quotes_p < q1 THEN 'low' ELSE 'high' END AS side "
    f"FROM ({_PEERS}) b JOIN (SELECT id_che300 AS i, user_years_d AS d, peers, {_PLACE.format(1)} AS q1, {_PLACE.format(3)} AS q3 "
    "FROM (SELECT *, COUNT(*) OVER (PARTITION BY id_che300, user_years_d) AS peers, row_number() OVER "
    f"(PARTITION BY id_che300, user_years_d ORDER BY quotes_p) AS place FROM ({_PEERS}) p) n GROUP BY 1, 2, 3) q "
    "ON b.id_che300 = i AND b.user_years_d IS NOT DISTINCT FROM d "
    "WHERE quotes_p < q1 - 1.5 * (q3 - q1) OR quotes_p > q3 + 1.5 * (q3 - q1)"
)

STOCK_SALE_PLAN = (
    "SELECT n.car_id, n.select_model_id, CASE WHEN n.pm IS NOT NULL THEN n.province END AS best_province, n.pm AS pm_now, "
    "l.pm AS pm_last, CAST(10000 * n.pm - cost AS DECIMAL(18,2)) AS margin_now FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY car_id, select_model_id ORDER BY pm DESC, province) AS k FROM ({FLEET_SCORES}) s "
    "WHERE select_partition_month = DATE '2018-09-17' AND car_id IN (SELECT car_id FROM fleet WHERE is_sold = 0)) n "
    f"JOIN (SELECT DISTINCT * FROM ({FLEET_SCORES}) s WHERE select_partition_month = DATE '2019-01-19') l "
    "ON l.car_id = n.car_id AND l.select_model_id = n.select_model_id AND l.province = n.province "
    "LEFT JOIN (SELECT DISTINCT car_id, cost FROM financials) m ON m.car_id = n.car_id WHERE k = 1"
)

STOCK_VALUE_FORECAST = (
    "SELECT project_name, select_partition_month, COUNT(*) AS cars, CAST(SUM(cost) AS DECIMAL(20,2)) AS cost, "
    "CAST(10000 * SUM(v) AS DECIMAL(20,2)) AS expected_value, CAST(10000 * SUM(v) - SUM(cost) AS DECIMAL(20,2)) AS margin "
    f"FROM (SELECT project_name, select_partition_month, car_id, MAX(cost) AS cost, {strict_mean('pm_price', 2)} AS v "
    f"FROM ({FLEET_VALUATION}) f WHERE is_sold = 0 GROUP BY 1, 2, 3) c WHERE v IS NOT NULL AND cost IS NOT NULL GROUP BY 1, 2"
)

_PLAIN = "trim(regexp_replace({}, ' +', ' ', 'g'))"
_CHANGED = ", ".join(
    f"CASE WHEN new_{c} IS DISTINCT FROM {c} THEN '{c}' END"
    for c in ("id_che300", "series", "model_year", "model_name", "model_price", "auto", "province")
)

REPAIRED_LISTINGS = (
    "SELECT car_platform, new_id_che300 AS id_che300, brand, new_series AS series, new_model_year AS model_year, "
    "new_model_name AS model_name, new_model_price AS model_price, color, new_auto AS auto, location, "
    "new_province AS province, regional, regDate, update_time, user_years, mile, quotes, "
    f"concat_ws(',', {_CHANGED}) AS repaired FROM (SELECT m.*, CASE WHEN car_id IS NULL THEN series ELSE car_series1 END AS new_series, "
    "CASE WHEN car_id IS NULL THEN m.model_name ELSE c.model_name END AS new_model_name, "
    "CASE WHEN car_id IS NULL THEN model_year ELSE substr(c.model_name, 1, 4) END AS new_model_year, "
    "coalesce(c.model_price, m.model_price) AS new_model_price, upper(auto) AS new_auto, CASE WHEN province IN "
    "(SELECT province FROM price_coefficients) THEN province ELSE coalesce(u.p, province) END AS new_province FROM ("
    "SELECT l.*, CASE WHEN id_che300 IN (SELECT car_id FROM model_catalog) THEN id_che300 ELSE coalesce(o.i, id_che300) END "
    f"AS new_id_che300 FROM listings l LEFT JOIN (SELECT {_PLAIN.format('model_name')} AS n, MIN(car_id) AS i FROM model_catalog "
    f"GROUP BY 1 HAVING COUNT(*) = 1) o ON o.n = {_PLAIN.format('l.model_name')}) m "
    "LEFT JOIN model_catalog c ON c.car_id = new_id_che300 LEFT JOIN (SELECT location AS a, province AS p, row_number() OVER "
    "(PARTITION BY location ORDER BY COUNT(*) DESC, province) AS k FROM listings WHERE province IN "
    "(SELECT province FROM price_coefficients) GROUP BY 1, 2) u ON u.a = location AND k = 1) r"
)

#: Query name to its SQL statement.
ORACLES: dict[str, str] = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
    and name not in ("LISTING_COLS", "COMPARABLE_COLS")
}
