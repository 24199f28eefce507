"""Each batch job against its reference SQL on DuckDB, over the smallest tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sparkworks.plans import cells, links, ml, streams, text

CASES = {
    "title_count": (text.title_count, text.TITLE_COUNT_SQL),
    "title_count_with_delimiter_file": (text.title_count_with_delimiter_file,
                                        text.TITLE_COUNT_WITH_DELIMITER_FILE_SQL),
    "title_word_pairs": (text.title_word_pairs, text.TITLE_WORD_PAIRS_SQL),
    "top_titles": (text.top_titles, text.TOP_TITLES_SQL),
    "top_title_statistics": (text.top_title_statistics, text.TOP_TITLE_STATISTICS_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "title_tokens": (text.title_tokens, text.TITLE_TOKENS_SQL),
    "title_mentions": (text.title_mentions, text.TITLE_MENTIONS_SQL),
    "title_vocabulary": (text.title_vocabulary, text.TITLE_VOCABULARY_SQL),
    "sample_title_lines": (text.sample_title_lines, text.SAMPLE_TITLE_LINES_SQL),
    "sampled_top_words": (text.sampled_top_words, text.SAMPLED_TOP_WORDS_SQL),
    "take_title_lines": (text.take_title_lines, text.TAKE_TITLE_LINES_SQL),
    "approx_top_title_words": (text.approx_top_title_words, text.APPROX_TOP_TITLE_WORDS_SQL),
    "parse_link_lines": (links.parse_link_lines, links.PARSE_LINK_LINES_SQL),
    "link_validation_report": (links.link_validation_report, links.LINK_VALIDATION_REPORT_SQL),
    "orphan_pages": (links.orphan_pages, links.ORPHAN_PAGES_SQL),
    "dangling_targets": (links.dangling_targets, links.DANGLING_TARGETS_SQL),
    "top_popular_links": (links.top_popular_links, links.TOP_POPULAR_LINKS_SQL),
    "popularity_league": (links.popularity_league, links.POPULARITY_LEAGUE_SQL),
    "popularity_league_large": (links.popularity_league_large, links.POPULARITY_LEAGUE_LARGE_SQL),
    "unlinked_league_members": (links.unlinked_league_members, links.UNLINKED_LEAGUE_MEMBERS_SQL),
    "in_degree_histogram": (links.in_degree_histogram, links.IN_DEGREE_HISTOGRAM_SQL),
    "connected_components": (links.connected_components, links.CONNECTED_COMPONENTS_SQL),
    "component_sizes": (links.component_sizes, links.COMPONENT_SIZES_SQL),
    "shortest_paths": (links.shortest_paths, links.SHORTEST_PATHS_SQL),
    "link_graph_summary": (links.link_graph_summary, links.LINK_GRAPH_SUMMARY_SQL),
    "create_cell_tables": (cells.create_cell_tables, cells.CREATE_CELL_TABLES_SQL),
    "insert_cells": (cells.insert_cells, cells.INSERT_CELLS_SQL),
    "quarantine_cell_puts": (cells.quarantine_cell_puts, cells.QUARANTINE_CELL_PUTS_SQL),
    "get_cells": (cells.get_cells, cells.GET_CELLS_SQL),
    "scan_cells": (cells.scan_cells, cells.SCAN_CELLS_SQL),
    "cell_row_maps": (cells.cell_row_maps, cells.CELL_ROW_MAPS_SQL),
    "cell_store_stats": (cells.cell_store_stats, cells.CELL_STORE_STATS_SQL),
    "delete_cells": (cells.delete_cells, cells.DELETE_CELLS_SQL),
    "rows_by_cell_value": (cells.rows_by_cell_value, cells.ROWS_BY_CELL_VALUE_SQL),
    "payroll_by_day": (cells.payroll_by_day, cells.PAYROLL_BY_DAY_SQL),
    "search_titles": (text.search_titles, text.SEARCH_TITLES_SQL),
    "page_triangles": (links.page_triangles, links.PAGE_TRIANGLES_SQL),
    "strongly_connected_components": (links.strongly_connected_components, links.STRONGLY_CONNECTED_COMPONENTS_SQL),
    "cell_version_history": (cells.cell_version_history, cells.CELL_VERSION_HISTORY_SQL),
    "salary_by_designation": (cells.salary_by_designation, cells.SALARY_BY_DESIGNATION_SQL),
    "sentence_word_count": (streams.sentence_word_count, streams.SENTENCE_WORD_COUNT_SQL),
    "parse_named_points": (ml.parse_named_points, ml.PARSE_NAMED_POINTS_SQL),
    "parse_labeled_rows": (ml.parse_labeled_rows, ml.PARSE_LABELED_ROWS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    job, sql = CASES[name]
    got = sorted((_norm(tuple(r)) for r in job(spark, small_dir).collect()), key=repr)
    expected = sorted((_norm(tuple(r)) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == expected
