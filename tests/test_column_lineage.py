"""Test column lineage on handwritten loads, and on full logs against a pure-Python reference."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from metriclode.functions.sql_columns import column_names
from metriclode.functions.sql_outline import sql_outline
from metriclode.operators.column_lineage import (
    extract_load_outputs,
    trace_metric_columns,
)
from metriclode.plans import relations
from metriclode.plans.extraction_sql import FLAT_JOBS
from tests.plain_sql import is_word, readable_runs, parse_statement
from tests.support import Dataset, assert_same_rows, group_rows, collect_rows


def test_column_names_extracts_only_column_references(spark):
    expressions = {
        "count ( * ) + 1e5 * 2 e3 - @rate": "",
        "SUM(t.`Net Value`) / NULLIF(COUNT(DISTINCT a.b.id), 0) -- no": "net value,id",
        "sum ( case when x in ( 'y' , \"z\" ) and not k is null then v else true end )": "x,k,v",
        "date_diff ( current_date ( ) , date_trunc ( day , week ( monday ) ) , month )": "day",
        "date_diff ( current_date , year , quarter ) + if ( month , week , 0 )": "year,month,week",
        "extract ( hour from date at time zone 'UTC' ) + f ( d - interval n day )": "date,d,n",
        "safe_cast ( a as numeric ( 9 , 2 ) ) || cast ( b as array < string > ) || c": "a,b,c",
        "max ( d > date '2024-01-01' ) over ( partition by p order by o desc nulls last )": "d,p,o",
        "sum ( rows ) over ( rows between unbounded preceding and current row )": "rows",
        "avg ( a ignore nulls ) over w + ( select max ( b ) , 1 from t ) + c": "a,c",
    }
    df = spark.createDataFrame([(text,) for text in expressions], "text string")
    names = F.array_join(column_names(sql_outline(F.col("text"))), ",")
    assert dict(df.select("text", names).collect()) == expressions


def collect_lineage(spark, load_statements, *metrics):
    jobs_df = spark.createDataFrame(
        [(text,) for text in load_statements], "query_text string"
    )
    schema = "report_id string, metric_sql_core string, source_table string"
    metrics_df = spark.createDataFrame([("r", *metric) for metric in metrics], schema)
    rows = collect_rows(trace_metric_columns(metrics_df, extract_load_outputs(jobs_df)))
    return {
        core_sql: sorted(
            f"{row['depth']} {row['source_table']}:{row['column_name']}"
            + "!" * row["is_origin"]
            for row in metric_rows
        )
        for core_sql, metric_rows in group_rows(rows, "metric_sql_core").items()
    }


def test_lineage_handles_aliases_wildcards_unions_and_cycles(spark):
    load_statements = [
        """INSERT INTO `p-1.mart.sales` SELECT DISTINCT o.*, O.Gross - r.`Sum Back` AS Net, units,
        (SELECT MAX(z) FROM stage.orders) + rates.fx AS fx, 1 AS fixed, gone.q AS q
        FROM stage.orders AS o JOIN p-1.stage.refunds r USING (id) JOIN ref.rates ON TRUE""",
        """create table stage.orders as with local as (select hidden as gross from raw.first)
        select price * qty as gross, * except (cost), local.x as y
        from raw.first join local using (k) union all
        select o.total gross, o.net as gross from `p-1.mart.sales` o -- , o.no AS gross""",
        "INSERT INTO raw.first SELECT qty, qty AS units FROM raw.first",
        "INSERT INTO raw.first SELECT broken AS price FROM (raw.never",
        "SELECT unloaded AS price FROM raw.first",
        None,
    ]
    sales = "p-1.mart.sales"
    assert collect_lineage(
        spark,
        load_statements * 2,
        ("sum ( net )", sales),
        ("sum ( units )", sales),
        ("sum ( units )", "raw.first"),
        ("max ( fx + fixed + q + cost + y )", sales),
        ("count ( * )", sales),
        ("sum ( gross )", "Stage.orders"),
    ) == {
        "sum ( net )": [
            f"0 {sales}:net",
            "1 p-1.stage.refunds:sum back!",
            "1 stage.orders:gross",
            "2 raw.first:price!",
            "2 raw.first:qty!",
        ],
        "sum ( units )": [
            f"0 {sales}:units",
            "0 raw.first:units",
            "1 raw.first:qty!",
            "1 stage.orders:units",
        ],
        "max ( fx + fixed + q + cost + y )": [
            *(f"0 {sales}:{name}" for name in ("cost", "fixed!", "fx", "q!", "y")),
            "1 ref.rates:fx!",
            "1 stage.orders:cost!",
            "1 stage.orders:y!",
        ],
        "sum ( gross )": ["0 Stage.orders:gross!"],
    }


def test_lineage_follows_long_chain_of_wildcards_and_aliases(spark):
    def column_at(depth):
        return f"c{(depth + 9) // 10}"

    load_statements = [
        f"INSERT INTO t{i} SELECT {'*' if i % 10 else f'{column_at(i + 1)} AS {column_at(i)}'} FROM t{i + 1}"
        for i in range(40)
    ]
    expected = sorted(f"{i} t{i}:{column_at(i)}" + "!" * (i == 40) for i in range(41))
    assert collect_lineage(spark, load_statements, ("sum ( c0 )", "t0")) == {
        "sum ( c0 )": expected
    }


def reference_columns(core_sql: str) -> set[str]:
    """Extract column names, supporting only the few SQL forms the generated dashboards use."""
    keywords = "case when then else end distinct null in over order partition by and or".split()
    tokens = parse_statement(
        re.sub(r" , (day|week|month|quarter|year) \)| as \w+ \)", "", core_sql)
    ).tokens
    names = {
        token
        for token, next_token in zip(tokens, [*tokens[1:], ""])
        if next_token != "("
    }
    return {*filter(is_word, names)} - {*keywords}


def test_lineage_job_matches_reference_bfs_over_select_star_loads(spark, data_root):
    data = Dataset(data_root / "sf0.01")
    upstream_tables = defaultdict(set)
    start_tables = defaultdict(set)
    for sql in {parse_statement(job["query_text"]) for job in data.sql(FLAT_JOBS)}:
        if (
            sql.well_formed
            and sql.target
            and " select s . * from " in " ".join(sql.tokens)
        ):
            upstream_tables[sql.target] |= {*sql.sources[:1]} - {sql.target}
    for report, sql in {*readable_runs(data)}:
        for _, core_sql in sql.metrics:
            for column in reference_columns(core_sql):
                start_tables[report, core_sql, column] |= {*sql.sources[:1]}

    expected = []
    for (report, core_sql, column), tables in start_tables.items():
        visited, depth = set(), 0
        while tables := tables - visited:
            expected += [
                (report, core_sql, table, column, depth, not upstream_tables[table])
                for table in tables
            ]
            visited, depth = visited | tables, depth + 1
            tables = set().union(*(upstream_tables[table] for table in tables))
    assert max(row[4] for row in expected) > 2
    result = relations.trace_metric_columns(spark, data.dir)
    assert_same_rows(result, (dict(zip(result.columns, row)) for row in expected))
