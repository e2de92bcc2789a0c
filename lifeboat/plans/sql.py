"""Reference SQL of the passenger jobs, in plain (DuckDB-compatible) SQL.

Each constant states what one job returns, over views named after the input
tables (``manifest``, ``manifest_unlabelled``, ``manifest_lines``,
``manifest_changes``). The tests run them with DuckDB and compare results with
the Spark jobs. They are specifications, not the implementation: the Spark jobs
are written with the DataFrame API.
"""

from __future__ import annotations

from lifeboat.plans import manifest as m

# Passengers: repeated manifest rows (always full copies) counted once.
PASSENGERS = "p AS (SELECT DISTINCT * FROM manifest)"


def rate(x: str) -> str:
    """Mean of integer ``x`` rounded to two decimals, halves up, exactly."""
    return (
        f"CASE WHEN count({x}) > 0 THEN CAST(((200 * sum({x}) + count({x})) // (2 * count({x}))) / 100 "
        f"AS DECIMAL(36,2)) END"
    )


def _case(expr: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {expr} {whens} END AS INTEGER)"


TITLE = r"regexp_extract(Name, '([A-Za-z]+\.)', 1)"
TITLE_CODE = _case(TITLE, m.TITLE_CODES)
SEX_CODE = _case("Sex", m.SEX_CODES)


def port_code(expr: str) -> str:
    return _case(expr, m.PORT_CODES)


def age_band(a: str) -> str:
    return (
        f"CAST(CASE WHEN {a} <= 14 THEN 1 WHEN {a} <= 28 THEN 2 WHEN {a} <= 42 THEN 3 "
        f"WHEN {a} <= 56 THEN 4 WHEN {a} > 56 THEN 5 ELSE 1 END AS INTEGER)"
    )


def fare_level(f: str) -> str:
    return (
        f"CAST(CASE WHEN {f} <= q1 THEN 1 WHEN {f} <= q2 THEN 2 WHEN {f} <= q3 THEN 3 "
        f"WHEN {f} > q3 THEN 4 END AS INTEGER)"
    )


BEING_ALONE = "CAST(CASE WHEN SibSp + Parch = 0 THEN 1 WHEN SibSp + Parch > 0 THEN 0 END AS INTEGER)"


def statistics_ctes(src: str = "p") -> str:
    """Fitted statistics of a passenger relation: age medians, port mode, fare quartiles."""
    return f"""
am AS (
  SELECT Pclass AS am_class, {SEX_CODE} AS am_sex,
         CAST(trunc(quantile_cont(Age, 0.5)) AS DOUBLE) AS am_median
  FROM {src} WHERE Pclass IS NOT NULL AND Sex IN ('male', 'female') GROUP BY 1, 2),
pm AS (
  SELECT (SELECT Embarked FROM {src} WHERE Embarked IS NOT NULL GROUP BY Embarked
          ORDER BY count(*) DESC, Embarked LIMIT 1) AS port_mode),
fq AS (
  SELECT CAST(quantile_cont(Fare, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(Fare, 0.5) AS DOUBLE) AS q2,
         CAST(quantile_cont(Fare, 0.75) AS DOUBLE) AS q3, count(Fare) AS n_fares FROM {src})"""


def features_select(src: str, label: bool) -> str:
    lab = "x.Survived, " if label else ""
    return f"""
SELECT x.PassengerId, {lab}x.Pclass,
       {TITLE_CODE.replace('Name', 'x.Name')} AS Title,
       {SEX_CODE.replace('Sex', 'x.Sex')} AS Sex,
       {age_band('coalesce(x.Age, am.am_median)')} AS Age,
       {fare_level('coalesce(x.Fare, fq.q2)')} AS Fare,
       {port_code('coalesce(x.Embarked, pm.port_mode)')} AS Embarked,
       {BEING_ALONE.replace('SibSp', 'x.SibSp').replace('Parch', 'x.Parch')} AS BeingAlone
FROM {src} x
LEFT JOIN am ON x.Pclass = am.am_class AND {SEX_CODE.replace('Sex', 'x.Sex')} = am.am_sex
CROSS JOIN pm CROSS JOIN fq"""


FEATURE_TABLE = f"WITH {PASSENGERS}, {statistics_ctes()}" + features_select("p", True)

UNLABELLED_FEATURE_TABLE = (
    f"WITH {PASSENGERS}, u AS (SELECT DISTINCT * FROM manifest_unlabelled), {statistics_ctes()}"
    + features_select("u", False)
)

FITTED_FEATURE_STATISTICS = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT 'age_median' AS statistic, am_class AS Pclass, am_sex AS Sex, am_median AS number, CAST(NULL AS VARCHAR) AS text FROM am
UNION ALL SELECT 'port_mode', NULL, NULL, NULL, port_mode FROM pm
UNION ALL SELECT 'fare_q1', NULL, NULL, q1, NULL FROM fq
UNION ALL SELECT 'fare_q2', NULL, NULL, q2, NULL FROM fq
UNION ALL SELECT 'fare_q3', NULL, NULL, q3, NULL FROM fq"""

EXTRACT_TITLE = f"WITH {PASSENGERS} SELECT PassengerId, {TITLE} AS title FROM p"
TITLE_CODE_BY_PASSENGER = f"WITH {PASSENGERS} SELECT PassengerId, {TITLE_CODE} AS Title FROM p"
SEX_AND_PORT_CODES = f"WITH {PASSENGERS} SELECT PassengerId, {SEX_CODE} AS Sex, {port_code('Embarked')} AS Embarked FROM p"
AGE_BAND = f"WITH {PASSENGERS} SELECT PassengerId, {age_band('Age')} AS Age FROM p"
BEING_ALONE_FLAG = f"WITH {PASSENGERS} SELECT PassengerId, {BEING_ALONE} AS BeingAlone FROM p"

AGE_FILLED_BY_GROUP = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT x.PassengerId, coalesce(x.Age, am.am_median) AS Age, (x.Age IS NULL AND am.am_median IS NOT NULL) AS age_filled
FROM p x LEFT JOIN am ON x.Pclass = am.am_class AND {SEX_CODE.replace('Sex', 'x.Sex')} = am.am_sex"""

PORT_FILLED_WITH_MODE = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT PassengerId, coalesce(Embarked, port_mode) AS Embarked FROM p CROSS JOIN pm"""

FARE_FILLED_WITH_MEDIAN = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT PassengerId, coalesce(Fare, q2) AS Fare FROM p CROSS JOIN fq"""

FARE_LEVEL = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT PassengerId, {fare_level('coalesce(Fare, q2)')} AS Fare FROM p CROSS JOIN fq"""

# Reports.

OVERALL_SURVIVAL_RATE = f"""WITH {PASSENGERS}
SELECT count(Survived) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       {rate('Survived')} AS SurvivalRate FROM p"""

RATE_BY_CLASS = f"WITH {PASSENGERS} SELECT Pclass, {rate('Survived')} AS SurvivalRate FROM p GROUP BY Pclass"
RATE_BY_SEX = f"WITH {PASSENGERS} SELECT Sex, {rate('Survived')} AS SurvivalRate FROM p GROUP BY Sex"
RATE_BY_PORT_AND_SEX = f"""WITH {PASSENGERS}
SELECT Embarked, Sex, {rate('Survived')} AS SurvivalRate FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked, Sex"""
RATE_BY_CLASS_AND_SEX = f"""WITH {PASSENGERS}
SELECT Pclass, Sex, count(*) AS passengers, {rate('Survived')} AS SurvivalRate FROM p GROUP BY Pclass, Sex"""

AGE_SURVIVAL_HISTOGRAM = f"""WITH {PASSENGERS},
h AS (SELECT CAST(floor(Age / 5) + 1 AS BIGINT) AS bucket, count(*) AS n, {rate('Survived')} AS r
      FROM p WHERE Age >= 0 AND Age < 100 GROUP BY 1),
b AS (SELECT range + 1 AS bucket FROM range(20))
SELECT CAST(b.bucket AS BIGINT) AS bucket, CAST(b.bucket * 5 AS BIGINT) AS value,
       coalesce(h.r, CAST(0 AS DECIMAL(36,2))) AS SurvivalRate, coalesce(h.n, 0) AS passengers
FROM b LEFT JOIN h ON b.bucket = h.bucket"""

FARE_SURVIVAL_HISTOGRAM = f"""WITH {PASSENGERS}
SELECT CAST(floor(Fare / 7.5) + 1 AS BIGINT) AS bucket, CAST((floor(Fare / 7.5) + 1) * 7.5 AS DOUBLE) AS value,
       {rate('Survived')} AS SurvivalRate, count(*) AS PassNum
FROM p WHERE Fare >= 0 AND Fare < 150 GROUP BY 1, 2"""

ALONE_VS_COMPANY_RATES = f"""WITH {PASSENGERS}
SELECT {rate('CASE WHEN Parch = 0 AND SibSp = 0 THEN Survived END')} AS AloneSurvival,
       {rate('CASE WHEN Parch + SibSp > 0 THEN Survived END')} AS NotAloneSurvival FROM p"""

RATE_BY_TITLE_GROUP = f"""WITH {PASSENGERS}
SELECT {TITLE_CODE} AS title_code, count(*) AS passengers, {rate('Survived')} AS SurvivalRate FROM p GROUP BY 1"""

RATE_BY_AGE_BAND = f"""WITH f AS ({FEATURE_TABLE})
SELECT Age AS AgeBand, count(*) AS passengers, {rate('Survived')} AS SurvivalRate FROM f GROUP BY 1"""

RATE_BY_FARE_LEVEL = f"""WITH f AS ({FEATURE_TABLE})
SELECT Fare AS FareLevel, count(*) AS passengers, {rate('Survived')} AS SurvivalRate FROM f GROUP BY 1"""

ROW_COUNTS_BY_CLASS = f"WITH {PASSENGERS} SELECT Pclass, count(*) AS passengers FROM p GROUP BY Pclass"
PORT_COUNTS = f"WITH {PASSENGERS} SELECT Embarked, count(*) AS passengers FROM p GROUP BY Embarked"
MOST_FREQUENT_PORT = f"""WITH {PASSENGERS},
c AS (SELECT Embarked, count(*) AS passengers FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked)
SELECT (SELECT Embarked FROM c ORDER BY passengers DESC, Embarked LIMIT 1) AS Embarked,
       coalesce((SELECT max(passengers) FROM c), 0) AS passengers"""
ROWS_MISSING_PORT = f"WITH {PASSENGERS} SELECT PassengerId, Pclass, Name, Fare FROM p WHERE Embarked IS NULL"
TITLE_VOCABULARY = f"""WITH {PASSENGERS}
SELECT {TITLE} AS title, count(*) AS passengers, {TITLE_CODE} AS title_code
FROM p GROUP BY 1"""

AGE_MEDIAN_BY_CLASS_SEX = f"""WITH {PASSENGERS}
SELECT Pclass, Sex, count(Age) AS ages, CAST(quantile_cont(Age, 0.5) AS DOUBLE) AS median_age FROM p GROUP BY Pclass, Sex"""

FARE_QUARTILES = f"""WITH {PASSENGERS}, {statistics_ctes()}
SELECT n_fares AS fares, q1, q2, q3 FROM fq"""

SHARED_TICKET_PROFILE = f"""WITH {PASSENGERS}
SELECT Ticket, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(DISTINCT Fare) AS fares, min(Fare) AS min_fare, max(Fare) AS max_fare
FROM p GROUP BY Ticket HAVING count(*) >= 2"""

_NUMERIC = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def _profile_row(c: str) -> str:
    if c in _NUMERIC:
        stats = (f"avg(CAST({c} AS DOUBLE)), stddev_samp(CAST({c} AS DOUBLE)), CAST(min({c}) AS DOUBLE), "
                 f"CAST(max({c}) AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)")
    else:
        stats = f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min({c}), max({c})"
    return f"SELECT '{c}', count(*), count({c}), count(*) - count({c}), {stats} FROM manifest"


PROFILE_MANIFEST = (
    "SELECT * FROM ("
    + " UNION ALL ".join(_profile_row(c) for c in m.COLUMNS)
    + ") t(column_name, rows, non_null, nulls, mean, stddev, min_num, max_num, min_text, max_text)"
)

DISTINCT_COUNTS_PER_COLUMN = (
    "SELECT * FROM ("
    + " UNION ALL ".join(f"SELECT '{c}', count(DISTINCT {c}) FROM manifest" for c in m.COLUMNS)
    + ") t(column_name, distinct_values)"
)

NULL_COUNTS_PER_COLUMN = (
    "SELECT * FROM ("
    + " UNION ALL ".join(f"SELECT '{c}', count(*) - count({c}) FROM manifest" for c in m.COLUMNS)
    + ") t(column_name, nulls)"
)

DEDUPE_MANIFEST = "SELECT DISTINCT * FROM manifest"

# Quality and change feed.

_RULES = f"""
SELECT PassengerId, 'title' AS rule FROM p WHERE {TITLE} NOT IN ({', '.join(f"'{t}'" for t in m.TITLE_CODES)}) OR Name IS NULL
UNION ALL SELECT PassengerId, 'sex' FROM p WHERE Sex IS NULL OR Sex NOT IN ('male', 'female')
UNION ALL SELECT PassengerId, 'port' FROM p WHERE Embarked IS NOT NULL AND Embarked NOT IN ('S', 'C', 'Q')
UNION ALL SELECT PassengerId, 'family' FROM p WHERE SibSp IS NULL OR Parch IS NULL
UNION ALL SELECT PassengerId, 'class' FROM p WHERE Pclass IS NULL OR Pclass NOT IN (1, 2, 3)
UNION ALL SELECT PassengerId, 'label' FROM p WHERE Survived IS NULL OR Survived NOT IN (0, 1)"""

VALIDATE_MANIFEST_ROWS = f"WITH {PASSENGERS} {_RULES}"

_ATTRS = ", ".join(m.ATTRIBUTES)

CHANGES = "c AS (SELECT DISTINCT * FROM manifest_changes)"


def _latest(upto: str = "") -> str:
    where = f"WHERE changed_at <= {upto}" if upto else ""
    return f"""WITH {PASSENGERS}, {CHANGES},
v AS (SELECT PassengerId, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS made, CAST(NULL AS BIGINT) AS cid, 'base' AS op, {_ATTRS} FROM p
      UNION ALL SELECT PassengerId, 1, changed_at, change_id, op, {_ATTRS} FROM c {where}),
w AS (SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY src DESC, made DESC, cid DESC) AS rn FROM v)
SELECT PassengerId, {_ATTRS} FROM w WHERE rn = 1 AND op <> 'delete'"""


UPSERT_MANIFEST_CHANGES = _latest()
MANIFEST_AS_OF = _latest("TIMESTAMPTZ '2026-06-01 00:00:00+00'")

PASSENGER_CHANGE_HISTORY = f"""WITH {PASSENGERS}, {CHANGES},
v AS (SELECT PassengerId, 0 AS src, CAST(NULL AS BIGINT) AS change_id, 'base' AS op, CAST(NULL AS TIMESTAMPTZ) AS valid_from, {_ATTRS} FROM p
      UNION ALL SELECT PassengerId, 1, change_id, op, changed_at,
      {', '.join(f"CASE WHEN op = 'delete' THEN NULL ELSE {a} END" for a in m.ATTRIBUTES)} FROM c),
o AS (SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY src, valid_from, change_id) AS rn,
             max(CASE WHEN src = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY PassengerId) AS hb,
             lead(valid_from) OVER (PARTITION BY PassengerId ORDER BY src, valid_from, change_id) AS valid_to,
             lead(src) OVER (PARTITION BY PassengerId ORDER BY src, valid_from, change_id) AS nxt FROM v)
SELECT PassengerId, CAST(rn - hb AS INTEGER) AS version, change_id, op, valid_from, valid_to, nxt IS NULL AS is_current, {_ATTRS} FROM o"""

LATE_CHANGE_REPORT = f"""WITH {CHANGES}
SELECT a.change_id, a.PassengerId, a.changed_at, a.arrived_at, count(*) AS overtaken_by
FROM c a JOIN c b ON a.PassengerId = b.PassengerId
 AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.change_id > a.change_id))
 AND b.arrived_at < a.arrived_at
GROUP BY 1, 2, 3, 4"""

# Raw CSV exports. Fields are found by splitting at every comma and gluing
# pieces back together while the running count of quotes is odd.


def _convert(v: str, name: str) -> str:
    t = m.COLUMN_TYPES[name].simpleString()
    if t in ("int", "bigint"):
        duck = "INTEGER" if t == "int" else "BIGINT"
        return f"CASE WHEN {v} <> '' AND regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS {duck}) END"
    if t == "double":
        return f"CASE WHEN {v} <> '' AND regexp_full_match({v}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({v} AS DOUBLE) END"
    return f"CASE WHEN {v} <> '' THEN {v} END"


_FIELD_PIVOT = ",\n       ".join(f"max(CASE WHEN fno = {i} THEN v END) AS f{i}" for i in range(len(m.COLUMNS)))
_TYPED = ",\n       ".join(f"{_convert(f'f{i}', c)} AS {c}" for i, c in enumerate(m.COLUMNS))
_BAD = " OR ".join(f"(f{i} <> '' AND ({_convert(f'f{i}', c)}) IS NULL)" for i, c in enumerate(m.COLUMNS))

PARSED_LINES = f"""
b AS (SELECT line_id, file_name, line_no, line,
             CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b0 FROM manifest_lines),
k AS (SELECT *, CASE WHEN suffix(b0, chr(13)) THEN substr(b0, 1, length(b0) - 1) ELSE b0 END AS c FROM b),
k2 AS (SELECT *, CASE WHEN c = '' OR c = '{m.HEADER}' THEN 'skipped' ELSE 'data' END AS kind,
              (length(c) - length(replace(c, '"', ''))) % 2 = 1 AS unclosed FROM k),
pc AS (SELECT line_id, unnest(string_split(c, ',')) AS piece, unnest(range(1, len(string_split(c, ',')) + 1)) AS idx
       FROM k2 WHERE kind = 'data'),
pq AS (SELECT *, sum(length(piece) - length(replace(piece, '"', ''))) OVER (PARTITION BY line_id ORDER BY idx) % 2 AS par FROM pc),
pf AS (SELECT *, coalesce(sum(CASE WHEN par = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY line_id ORDER BY idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fno FROM pq),
fr AS (SELECT line_id, fno, string_agg(piece, ',' ORDER BY idx) AS raw FROM pf GROUP BY 1, 2),
fv AS (SELECT line_id, fno, CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND suffix(raw, '"')
              THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS v FROM fr),
fl AS (SELECT line_id, count(*) AS nf,
       {_FIELD_PIVOT}
       FROM fv GROUP BY line_id),
parsed AS (SELECT k2.line_id, k2.file_name, k2.line_no, k2.line, k2.kind,
       CASE WHEN k2.kind <> 'data' THEN NULL
            WHEN k2.unclosed OR fl.nf <> {len(m.COLUMNS)} THEN 'field_count'
            WHEN {_BAD} THEN 'bad_value' END AS reason,
       {_TYPED}
       FROM k2 LEFT JOIN fl USING (line_id))"""

_POSITIONAL = ", ".join(m.COLUMNS)

INGEST_MANIFEST_CSV = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, {_POSITIONAL} FROM parsed WHERE kind = 'data' AND reason IS NULL"""

INGEST_REJECTED_LINES = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

CONFORM_POSITIONAL_IMPORT = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, {_POSITIONAL} FROM parsed WHERE kind = 'data' AND (reason IS NULL OR reason <> 'field_count')"""

INGEST_FILE_SUMMARY = f"""WITH {PARSED_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'skipped') AS skipped,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM parsed GROUP BY file_name"""

# Models.

SPLIT = "CASE WHEN ('0x' || substr(md5('{seed}:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END"

TRAIN_TEST_SPLIT = f"WITH {PASSENGERS} SELECT PassengerId, {SPLIT.format(seed=m.DEFAULT_SEED)} AS split FROM p"

LABEL_INDEX = f"""WITH {PASSENGERS},
c AS (SELECT Survived, count(*) AS passengers FROM p WHERE Survived IS NOT NULL GROUP BY Survived)
SELECT Survived, passengers,
       CAST(row_number() OVER (ORDER BY passengers DESC, CAST(Survived AS VARCHAR)) - 1 AS DOUBLE) AS label_index FROM c"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in m.FEATURES)

ASSEMBLE_FEATURES = f"""WITH f AS ({FEATURE_TABLE})
SELECT PassengerId, Survived, [{', '.join(m.FEATURES)}] AS features FROM f WHERE {_COMPLETE}"""

_NB_PARAMS = f"""f AS ({FEATURE_TABLE}),
t AS (SELECT * FROM f WHERE {_COMPLETE} AND Survived IS NOT NULL),
n AS (SELECT count(*) AS big_n FROM t),
c AS (SELECT Survived, count(*) AS nc, {', '.join(f'sum({x}) AS s_{x}' for x in m.FEATURES)},
             sum({' + '.join(m.FEATURES)}) AS sc FROM t GROUP BY Survived),
nb AS ({' UNION ALL '.join(
    f"SELECT Survived, '{x}' AS feature, ln((nc + 1.0) / (big_n + 2)) AS log_prior, ln((s_{x} + 1.0) / (sc + 7)) AS log_weight FROM c CROSS JOIN n"
    for x in m.FEATURES)})"""

NAIVE_BAYES_MODEL = f"WITH {PASSENGERS}, {statistics_ctes()}, {_NB_PARAMS} SELECT * FROM nb"

def _nb_predictions(features_cte: str, with_label: bool) -> str:
    lab = "f.Survived, " if with_label else ""
    group = "PassengerId, Survived" if with_label else "PassengerId"
    return f"""WITH {PASSENGERS}, {statistics_ctes()}, {_NB_PARAMS}, {features_cte}
w AS (SELECT Survived AS cls, {', '.join(f"max(CASE WHEN feature = '{x}' THEN log_weight END) AS w_{x}" for x in m.FEATURES)},
             max(log_prior) AS prior FROM nb GROUP BY Survived),
s AS (SELECT g.PassengerId, {lab.replace('f.', 'g.')}w.cls, w.prior + {' + '.join(f'g.{x} * w.w_{x}' for x in m.FEATURES)} AS score,
             {' AND '.join(f'g.{x} IS NOT NULL' for x in m.FEATURES)} AS ok
      FROM g CROSS JOIN w),
top AS (SELECT (SELECT Survived FROM c ORDER BY nc DESC, CAST(Survived AS VARCHAR) LIMIT 1) AS major)
SELECT {group},
       CASE WHEN bool_and(ok) THEN CAST(CASE WHEN max(score) FILTER (WHERE cls = 1) > max(score) FILTER (WHERE cls = 0) THEN 1
                                              WHEN max(score) FILTER (WHERE cls = 1) < max(score) FILTER (WHERE cls = 0) THEN 0
                                              ELSE (SELECT major FROM top) END AS INTEGER) END AS prediction,
       CASE WHEN bool_and(ok) THEN exp(max(score) FILTER (WHERE cls = 1))
            / (exp(max(score) FILTER (WHERE cls = 0)) + exp(max(score) FILTER (WHERE cls = 1))) END AS probability
FROM s GROUP BY {group}"""


NAIVE_BAYES_PREDICTIONS = _nb_predictions("g AS (SELECT * FROM f),", True)

# Unlabelled passengers scored by the naive Bayes model of the labelled manifest.
UNLABELLED_NAIVE_BAYES_PREDICTIONS = _nb_predictions(
    "u AS (SELECT DISTINCT * FROM manifest_unlabelled), g AS (" + features_select("u", False) + "),", False
)

FEATURE_CODE_COUNTS = f"""WITH f AS ({FEATURE_TABLE})
{' UNION ALL '.join(f"SELECT '{x}' AS feature, {x} AS code, count(*) AS passengers FROM f GROUP BY {x}" for x in m.FEATURES)}"""

# Row counts of the segment reports, as the combined report job returns them.
SURVIVAL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({statement})"
    for name, statement in [
        ("overall_survival_rate", OVERALL_SURVIVAL_RATE),
        ("rate_by_class", RATE_BY_CLASS),
        ("rate_by_sex", RATE_BY_SEX),
        ("rate_by_port_and_sex", RATE_BY_PORT_AND_SEX),
        ("age_survival_histogram", AGE_SURVIVAL_HISTOGRAM),
        ("fare_survival_histogram", FARE_SURVIVAL_HISTOGRAM),
        ("alone_vs_company_rates", ALONE_VS_COMPANY_RATES),
        ("rate_by_class_and_sex", RATE_BY_CLASS_AND_SEX),
    ]
)

FEATURE_SURVIVAL_RATES = f"""WITH f AS ({FEATURE_TABLE})
{' UNION ALL '.join(f"SELECT '{x}' AS feature, {x} AS code, count(*) AS passengers, {rate('Survived')} AS SurvivalRate FROM f GROUP BY {x}" for x in m.FEATURES)}"""

_VARIABLES = [m.LABEL, *m.FEATURES]
_PAIRS = [(a, b) for i, a in enumerate(_VARIABLES) for b in _VARIABLES[i + 1:]]

FEATURE_ASSOCIATIONS = f"""WITH f AS MATERIALIZED ({FEATURE_TABLE}),
pairs(va, vb) AS (VALUES {', '.join(f"('{a}', '{b}')" for a, b in _PAIRS)}),
o AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS va, '{b}' AS vb, {a} AS a, {b} AS b, count(*) AS k FROM f WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
    for a, b in _PAIRS)}),
x AS (SELECT va, vb, a, sum(k) AS ka FROM o GROUP BY ALL),
y AS (SELECT va, vb, b, sum(k) AS kb FROM o GROUP BY ALL),
t AS (SELECT va, vb, sum(k) AS n, least(count(DISTINCT a), count(DISTINCT b)) AS q FROM o GROUP BY ALL),
chi AS (SELECT va, vb, sum(power(coalesce(k, 0) - ka * kb / n, 2) / (ka * kb / n)) AS chi
        FROM x JOIN y USING (va, vb) JOIN t USING (va, vb) LEFT JOIN o USING (va, vb, a, b) GROUP BY ALL)
SELECT va AS variable_a, vb AS variable_b, CAST(coalesce(n, 0) AS BIGINT) AS passengers,
       CASE WHEN q > 1 THEN chi END AS chi_squared, CASE WHEN q > 1 THEN sqrt(chi / (n * (q - 1))) END AS cramers_v
FROM pairs LEFT JOIN t USING (va, vb) LEFT JOIN chi USING (va, vb)"""

SURVIVAL_SEGMENTS = f"""WITH f AS ({FEATURE_TABLE}),
c AS MATERIALIZED (SELECT {', '.join(m.FEATURES)}, count(*) AS m, count(*) FILTER (WHERE Survived = 1) AS k,
             {' + '.join(f'(1 - GROUPING({x}))' for x in m.FEATURES)} AS fixed
      FROM f GROUP BY CUBE ({', '.join(m.FEATURES)})
      HAVING {' AND '.join(f'(GROUPING({x}) = 1 OR {x} IS NOT NULL)' for x in m.FEATURES)}),
w AS (SELECT CAST(m AS DOUBLE) AS n, CAST(k AS DOUBLE) AS s FROM c WHERE fixed = 0)
SELECT {', '.join(m.FEATURES)}, m AS passengers, k AS survivors, k / m AS survival_rate,
       CASE WHEN s > 0 AND s < n THEN (k * n - m * s) / sqrt(m * s * (n - m) * (n - s)) END AS association
FROM c CROSS JOIN w
WHERE fixed > 0 AND NOT EXISTS (
    SELECT 1 FROM c AS wider WHERE wider.m = c.m AND wider.fixed = c.fixed - 1
    AND {' AND '.join(f'(wider.{x} IS NULL OR wider.{x} = c.{x})' for x in m.FEATURES)})"""

UNLABELLED_DRIFT_REPORT = f"""WITH a AS MATERIALIZED ({FEATURE_TABLE}), b AS MATERIALIZED ({UNLABELLED_FEATURE_TABLE})
{' UNION ALL '.join(f'''SELECT '{x}' AS feature, sum(abs(coalesce(ka, 0) / (SELECT count(*) FROM a) - coalesce(kb, 0) / (SELECT count(*) FROM b))) / 2 AS distance,
       CAST(coalesce(sum(kb) FILTER (WHERE ka IS NULL AND v IS NOT NULL), 0) AS BIGINT) AS unseen,
       CAST(coalesce(sum(kb) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS unscorable
FROM (SELECT coalesce(p.v, q.v) AS v, ka, kb FROM (SELECT {x} AS v, count(*) AS ka FROM a GROUP BY 1) AS p
      FULL JOIN (SELECT {x} AS v, count(*) AS kb FROM b GROUP BY 1) AS q ON p.v IS NOT DISTINCT FROM q.v)''' for x in m.FEATURES)}"""
