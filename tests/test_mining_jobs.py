"""Tests comparing mining jobs with a pure-Python reference parse of every logged SQL statement."""

import re
from collections import Counter, defaultdict

from metriclode.plans import catalog, extraction_sql, mining, mining_sql, steps, usage
from metriclode.vocabulary import BUSINESS_DOMAINS
from tests.plain_sql import split_table_path, readable_runs
from tests.support import (
    assert_same_rows,
    group_rows,
    select_fields,
    read_csv_folder,
    collect_rows,
)

UNIT_TO_GRAIN = dict(
    day="daily", week="weekly", month="monthly", quarter="quarterly", year="yearly"
)


def get_tables_by_report(data):
    tables = defaultdict(set)
    for report, sql in readable_runs(data):
        tables[report].update(sql.sources)
    return tables


def get_report_lookup(data):
    rows = data.sql(extraction_sql.REPORT_DIRECTORY)
    return defaultdict(dict, {row["report_id"]: row for row in rows})


def get_report_domains(data):
    keywords = {
        (row["keyword"].lower(), row["business_domain"])
        for row in data.rows("domain_keywords")
        if row["keyword"] is not None and row["business_domain"] in BUSINESS_DOMAINS
    }
    report_lookup = get_report_lookup(data)
    tables = get_tables_by_report(data)
    domains = {}
    for report in {job["report_id"] for job in data.sql(extraction_sql.FLAT_JOBS)} - {
        None
    }:
        text = " ".join(
            [report_lookup[report].get("report_name") or "", *tables[report]]
        )
        words = {word.lower() for word in re.findall("[A-Za-z]+", text)}
        hits = Counter(domain for keyword, domain in keywords if keyword in words)
        domains[report] = min(
            hits.items(), key=lambda hit: (-hit[1], hit[0]), default=("other", 0)
        )
    return domains


def get_report_grains(data):
    votes, grains = defaultdict(Counter), {}
    for report, sql in readable_runs(data):
        votes[report].update(sql.units)
    for report, unit_counts in votes.items():
        max_votes = max(unit_counts.values(), default=0)
        top_grains = [
            UNIT_TO_GRAIN[unit]
            for unit in unit_counts
            if unit_counts[unit] == max_votes
        ] or ["none"]
        grains[report] = (top_grains[0] if len(top_grains) == 1 else "mixed", max_votes)
    return grains


def test_extract_source_tables(spark, data):
    reference_counts = Counter()
    primary_counts = Counter()
    for report, sql in readable_runs(data):
        reference_counts.update((report, table) for table in sql.sources)
        primary_counts.update((report, table) for table in sql.sources[:1])
    expected = [
        dict(
            report_id=report,
            source_table=table,
            log_rows=count,
            primary_rows=primary_counts[report, table],
        )
        | split_table_path(table)
        for (report, table), count in reference_counts.items()
    ]
    assert_same_rows(mining.extract_source_tables(spark, data.dir), expected)


def test_data_source_lists(spark, data):
    expected = [
        {"report_id": report, "primary_data_sources": ";".join(sorted(tables))}
        for report, tables in get_tables_by_report(data).items()
        if tables
    ]
    assert_same_rows(steps.data_source_lists(spark, data.dir), expected)


def test_build_metric_sql(spark, data):
    exact_flags = defaultdict(bool)
    for report, sql in readable_runs(data):
        is_simple_select = sql.tokens.count("select") == 1 and not {
            "join",
            "where",
            "having",
        } & {*sql.tokens}
        for table in sql.sources[:1]:
            for alias, core, is_nested in sql.metric_items:
                exact_flags[report, alias, core, table] |= (
                    is_simple_select and not is_nested
                )
    expected = [
        {
            "report_id": report,
            "metric_id": alias,
            "metric_sql_core": core,
            "source_table": table,
            "sql_logic": f"SELECT {core} AS `{alias}` FROM `{table}`",
            "is_exact": is_exact,
        }
        for (report, alias, core, table), is_exact in exact_flags.items()
    ]
    assert_same_rows(mining.build_metric_sql(spark, data.dir), expected)


def test_classify_business_domain(spark, data):
    expected = [
        {"report_id": report, "business_domain": domain, "hits": hits}
        for report, (domain, hits) in get_report_domains(data).items()
    ]
    assert_same_rows(mining.classify_business_domain(spark, data.dir), expected)


def test_infer_date_grain(spark, data):
    expected = [
        {"report_id": report, "date_grain": grain, "votes": votes}
        for report, (grain, votes) in get_report_grains(data).items()
    ]
    assert_same_rows(mining.infer_date_grain(spark, data.dir), expected)


def test_summarize_dashboards(spark, data):
    report_lookup = get_report_lookup(data)
    tables = get_tables_by_report(data)
    domains = get_report_domains(data)
    grains = get_report_grains(data)
    metrics = group_rows(data.sql(mining_sql.BASE_METRICS), "report_id")
    expected = [
        {
            "dashboard_id": report,
            "dashboard_name": report_lookup[report].get("report_name"),
            "prompt_version": "1.1",
            "primary_data_sources": ";".join(sorted(tables[report])),
            "business_domain": domains[report][0],
            "complexity_score": score_row["complexity_score"],
            "total_metrics_identified": len(metrics[report]),
            "base_metric_count": len(
                {row["base_metric_id"] for row in metrics[report]}
            ),
            "date_grain": grains[report][0],
        }
        for report, (score_row,) in group_rows(
            data.sql(mining_sql.COMPLEXITY_SCORES), "report_id"
        ).items()
    ]
    summaries = collect_rows(mining.summarize_dashboards(spark, data.dir))
    assert_same_rows(select_fields(summaries, *expected[0]), expected)
    for row in summaries:
        assert row["score_reasoning"].count(".") == 1
        if row["total_metrics_identified"] == row["base_metric_count"]:
            assert row["consolidation_score"] == 1
        elif row["base_metric_count"] == 1:
            assert row["consolidation_score"] == 10


def test_every_metric_has_name_and_description(spark, data):
    key_columns = ("report_id", "metric_id", "metric_sql_core")
    metrics = collect_rows(mining.describe_metrics(spark, data.dir))
    assert_same_rows(
        select_fields(metrics, *key_columns),
        select_fields(data.sql(mining_sql.IDENTIFIED_METRICS), *key_columns),
    )
    for row in metrics:
        assert (
            any(map(str.isupper, row["metric_name"])) and "_" not in row["metric_name"]
        )
        assert not re.fullmatch("C [0-9A-Fa-f]{3}", row["metric_name"])
        assert row["business_description"].endswith(".")


def test_source_table_impact(spark, data):
    report_lookup = get_report_lookup(data)
    views_by_report = group_rows(data.sql(extraction_sql.VIEWS), "report_id")
    reads_by_table = defaultdict(Counter)
    cores_by_table = defaultdict(set)
    for report, sql in readable_runs(data):
        for table in sql.sources:
            reads_by_table[table][report] += 1
        for table in sql.sources[:1]:
            cores_by_table[table].update(core for _, core in sql.metrics)

    def count_distinct_users(emails):
        return len({email.lower() for email in emails if email is not None})

    expected = [
        {
            "source_table": table,
            "report_count": len(reports),
            "log_rows": reports.total(),
            "definition_count": len(cores_by_table[table]),
            "owner_count": count_distinct_users(
                report_lookup[report].get("report_owner") for report in reports
            ),
            "viewers": count_distinct_users(
                view["viewer"] for report in reports for view in views_by_report[report]
            ),
        }
        for table, reports in reads_by_table.items()
    ]
    assert_same_rows(usage.source_table_impact(spark, data.dir), expected)


def test_build_metric_catalog(spark, data, tmp_path):
    popular_reports = {
        row["report_id"] for row in data.sql(extraction_sql.POPULAR_REPORTS)
    }
    variants = data.sql(
        f"FROM ({mining_sql.BASE_METRICS}) NATURAL JOIN ({mining_sql.IDENTIFIED_METRICS})"
    )
    variants = [row for row in variants if row["report_id"] in popular_reports]
    base_metrics = group_rows(
        variants, lambda row: (row["report_id"], row["base_metric_id"])
    )
    domains = get_report_domains(data)
    governed_metrics = defaultdict(list)
    for (report, _), rows in base_metrics.items():
        by_core = group_rows(rows, "metric_sql_core")
        core = min(
            by_core, key=lambda core: (-sum(r["log_rows"] for r in by_core[core]), core)
        )
        governed_metrics[domains[report][0], core] += rows
    expected = [
        {
            "business_domain": domain,
            "governed_sql_core": core,
            "dashboard_count": (count := len({row["report_id"] for row in rows})),
            "variant_count": len(rows),
            "metric_type": (
                "domain_core_metric" if count > 1 else "dashboard_specialized_metric"
            ),
        }
        for (domain, core), rows in governed_metrics.items()
    ]
    catalog_rows = collect_rows(
        catalog.build_metric_catalog(spark, data.dir, str(tmp_path))
    )
    assert_same_rows(select_fields(catalog_rows, *expected[0]), expected)
    assert len({row["domain_metric_id"] for row in catalog_rows}) == len(catalog_rows)
    assert all(
        row["metric_name"] and row["business_description"] for row in catalog_rows
    )

    output_tables = {table.name: read_csv_folder(table) for table in tmp_path.iterdir()}
    assert "primary_data_sources" not in output_tables["metrics"][0]
    assert {name: len(rows) for name, rows in output_tables.items()} == {
        "dashboards": len(popular_reports & set(get_report_grains(data))),
        "metrics": len(variants),
        "consolidated_metrics": len(base_metrics),
        "dashboard_analysis": len({report for report, _ in base_metrics}),
        "domain_recommendations": len(catalog_rows),
    }
