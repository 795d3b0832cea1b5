"""Tests comparing similarity and graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from metriclode.operators import graph, similarity
from metriclode.plans import extraction_sql, relations
from metriclode.sources.workspace import materialize
from tests.plain_sql import readable_runs, parse_statement
from tests.support import assert_same_rows, group_rows, collect_rows


def brute_force_similar_pairs(sets, min_similarity, min_shared):
    for a, b in combinations(sorted(sets), 2):
        shared_count = len(sets[a] & sets[b])
        if (
            shared_count >= min_shared
            and (jaccard := shared_count / len(sets[a] | sets[b])) >= min_similarity
        ):
            yield a, b, shared_count, jaccard


def bfs_distances(start_nodes, adjacency):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def families(links_by_node):
    adjacency = defaultdict(set)
    component_by_node = {}
    for node, links in links_by_node.items():
        for link in links:
            adjacency[node].add((link,))
            adjacency[link,].add(node)
    for node in links_by_node:
        if node not in component_by_node:
            members = sorted(
                bfs_distances([node], adjacency).keys() & links_by_node.keys()
            )
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def reference_page_rank(adjacency, iterations=20):
    nodes = {
        node
        for src, targets in adjacency.items()
        for dst in targets
        for node in (src, dst)
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            score for node, score in scores.items() if not adjacency.get(node)
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for src, targets in adjacency.items():
            for dst in targets:
                contributions[dst] += scores[src] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    return scores


def get_lineage_edges(data):
    tables_by_report = defaultdict(set)
    upstream_by_table = defaultdict(set)
    for report, sql in readable_runs(data):
        tables_by_report[report].update(sql.sources)
    for job in data.sql(extraction_sql.FLAT_JOBS):
        sql = parse_statement(job["query_text"])
        if sql.well_formed and sql.target:
            upstream_by_table[sql.target] |= set(sql.sources) - {sql.target}
    return tables_by_report, upstream_by_table


def get_calculation_sets(data):
    sets = defaultdict(frozenset)
    for report, sql in readable_runs(data):
        sets[report] |= {
            (table, core) for table in sql.sources[:1] for _, core in sql.metrics
        }
    return sets


def test_redundant_dashboards(spark, data):
    viewers = Counter(
        {
            r["report_id"]: r["viewers"]
            for r in data.sql(extraction_sql.REPORT_DIRECTORY)
        }
    )
    sets, expected = get_calculation_sets(data), []
    for calculations, reports in group_rows(filter(sets.get, sets), sets.get).items():
        canonical_report, *duplicates = sorted(
            reports, key=lambda report: (-viewers[report], report)
        )
        group = {
            "keep": canonical_report,
            "group_size": len(reports),
            "calculations": len(calculations),
        }
        expected += [
            group | {"report_id": duplicate, "viewers": viewers[duplicate]}
            for duplicate in duplicates
        ]
    assert expected
    assert_same_rows(relations.redundant_dashboards(spark, data.dir), expected)


def test_near_duplicate_dashboards(spark, data):
    sets = get_calculation_sets(data)
    columns = ("report_a", "report_b", "shared_count", "similarity")
    expected = [
        dict(zip(columns, pair)) for pair in brute_force_similar_pairs(sets, 0.7, 2)
    ]
    assert expected
    assert_same_rows(relations.near_duplicate_dashboards(spark, data.dir), expected)


def test_report_copy_families(spark, data):
    shapes_by_report = {
        job["report_id"]: set()
        for job in data.sql(extraction_sql.FLAT_JOBS)
        if job["report_id"]
    }
    for report, sql in readable_runs(data):
        if report and sql.metrics:
            shapes_by_report[report].add(sql.shape)
    expected = [
        {"report_id": report, "family_id": members[0], "family_size": len(members)}
        for report, members in families(shapes_by_report).items()
    ]
    assert_same_rows(relations.report_copy_families(spark, data.dir), expected)


def test_metric_families(spark, data):
    rows_by_base = group_rows(data.rows("saved_metrics"), "base_metric_id")
    rows_by_base.pop(None, None)
    logic_by_base = {
        base: {parse_statement(r["metric_sql_core"]).logic for r in rows_by_base[base]}
        - {None}
        for base in rows_by_base
    }
    dashboard_counts = {
        base: len({row["dashboard_id"] for row in rows_by_base[base]} - {None})
        for base in rows_by_base
    }
    expected = [
        {
            "base_metric_id": base,
            "family_id": members[0],
            "family_size": len(members),
            "preferred_id": max(members, key=dashboard_counts.get),
        }
        for base, members in families(logic_by_base).items()
    ]
    assert_same_rows(relations.metric_families(spark, data.dir), expected)


def test_upstream_table_lineage(spark, data):
    tables_by_report, upstream_by_table = get_lineage_edges(data)
    expected = [
        {
            "report_id": report,
            "source_table": table,
            "depth": depth,
            "is_origin": not upstream_by_table[table],
        }
        for report, tables in tables_by_report.items()
        for table, depth in bfs_distances(tables, upstream_by_table).items()
    ]
    assert_same_rows(relations.upstream_table_lineage(spark, data.dir), expected)


def test_unread_table_loads(spark, data):
    tables_by_report, upstream_by_table = get_lineage_edges(data)
    used_tables = bfs_distances(
        set().union(*tables_by_report.values()), upstream_by_table
    )
    jobs = [
        j
        for j in data.sql(extraction_sql.JOB_HISTORY)
        if parse_statement(j["query_text"]).well_formed
    ]
    expected = [
        {
            "source_table": table,
            "load_count": len(loads),
            "billed_bytes": sum(
                max(load["total_billed_bytes"] or 0, 0) for load in loads
            ),
            "slot_ms": sum(max(load["total_slot_ms"] or 0, 0) for load in loads),
            "last_load_at": max(
                filter(None, (load["start_time"] for load in loads)), default=None
            ),
        }
        for table, loads in group_rows(
            jobs, lambda job: parse_statement(job["query_text"]).target
        ).items()
        if table and table not in used_tables
    ]
    assert_same_rows(relations.unread_table_loads(spark, data.dir), expected)


def test_rank_source_tables(spark, data):
    tables_by_report, upstream_by_table = get_lineage_edges(data)
    adjacency = {
        (report,): tables for report, tables in tables_by_report.items()
    } | upstream_by_table
    scores = {
        n: score
        for n, score in reference_page_rank(adjacency).items()
        if isinstance(n, str)
    }
    dependents = Counter(table for tables in adjacency.values() for table in tables)
    ranked = collect_rows(relations.rank_source_tables(spark, data.dir))
    assert {row["source_table"]: row["score"] for row in ranked} == pytest.approx(
        scores, rel=1e-10
    )
    assert all(row["dependents"] == dependents[row["source_table"]] for row in ranked)


def test_long_chain_is_one_connected_component(spark):
    nodes = random.Random(1).sample(range(3_000), 3_000)
    chain = [
        (node, link) for index, node in enumerate(nodes) for link in (index, index + 1)
    ]
    memberships_df = spark.createDataFrame(
        [*chain, (-1, None), (-2, None)], "node int, link int"
    )
    sizes = Counter(
        row["family_id"]
        for row in collect_rows(graph.find_connected_components(memberships_df))
    )
    assert sizes == {0: 3_000, -1: 1, -2: 1}


def test_shortest_distances_on_long_cycle_use_few_iterations_and_no_transitive_closure(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    adjacency = {n: {(n + 1) % 400} for n in range(400)} | {20: {21, 90}}
    edges = [(src, dst) for src in adjacency for dst in adjacency[src]]
    starts_df, edges_df = (
        spark.createDataFrame(r, "origin int, reaches int") for r in ([(-1, 7)], edges)
    )
    distances = {
        row.reaches: row.depth
        for row in graph.compute_shortest_distances(starts_df, edges_df).collect()
    }
    assert distances == bfs_distances([7], adjacency)
    assert max(row_counts) <= len(edges) and len(row_counts) < 40


def test_page_rank_on_shallow_dag(spark):
    adjacency = {"a": {"b", "c"}, "b": {"c"}}
    edges = [(src, dst) for src, targets in adjacency.items() for dst in targets]
    ranks_df = graph.page_rank(
        spark.createDataFrame(edges, "origin string, reaches string")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(adjacency), rel=1e-12
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.7])
def test_similar_pairs_of_heavily_overlapping_random_sets(spark, min_similarity):
    rng = random.Random(2)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 11))) for n in range(250)}
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(rows, "owner int, element int"), min_similarity, 2
    )
    assert sorted(map(tuple, pairs_df.collect())) == list(
        brute_force_similar_pairs(sets, min_similarity, 2)
    )
