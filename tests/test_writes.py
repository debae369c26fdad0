"""Jobs that write: export round trip, report sink, the file job, merges and streams.

Rating files and catalogue lines written here are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from cinerank.operators.ratings import valid_ratings
from cinerank.plans import sink, storage
from cinerank.plans.export import (
    BLOCKS,
    exported_line_counts,
    rating_file_texts,
    write_rating_files,
)
from cinerank.plans.job import run_dissent_report_job
from cinerank.plans.sink import (
    IN_PROGRESS_MARKER,
    OutputExistsError,
    read_lines,
    read_report,
    write_report_lines,
)
from cinerank.plans.storage import AppendTable, SnapshotTable

RATINGS = [
    (1, 10, 5, "2005-01-01"), (1, 10, 5, "2005-01-01"), (1, 11, 3, None), (1, 11, 3, ""),
    (1, 12, 99, "2005/01/02"), (2, 10, 1, "2004-05-05"), (2, None, 4, "x"), (3, 13, None, "y"),
    (5000000000, 7000000000, 0, "2001-01-01"),
]


def _write_text(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_export_writes_a_hot_movie_from_blocks(spark, scratch):
    ids = spark.range(3000)
    hot = ids.selectExpr("1L AS movie_id", "id AS customer_id", "3 AS rating", "'2005-01-01' AS rating_date")
    texts = rating_file_texts(hot.unionByName(hot))
    assert texts.count() <= BLOCKS + 1
    write_rating_files(spark, hot.unionByName(hot), f"{scratch}/export")
    assert [tuple(r) for r in exported_line_counts(spark, f"{scratch}/export").collect()] == [(1, 3000)]


def test_report_sink_one_file_ordered_and_refuses_existing(spark, scratch):
    lines = spark.createDataFrame([(3, "3,C, with comma,-1,d"), (1, "1,A,2000,d"), (2, '2,"B",1999,')],
                                  "customer_id bigint, line string")
    out = f"{scratch}/report"
    write_report_lines(spark, lines, out)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["1,A,2000,d", '2,"B",1999,', "3,C, with comma,-1,d"]
    with pytest.raises(OutputExistsError):
        write_report_lines(spark, lines, out)
    back = sorted(tuple(r) for r in read_report(spark, out).collect())
    assert back == [(1, "A", 2000, "d"), (2, '"B"', 1999, ""), (3, "C, with comma", None, "d")]


def _stage_job_inputs(root: str) -> tuple[str, str]:
    ratings_dir, titles_dir = f"{root}/ratings", f"{root}/titles"
    for movie, body in {
        1: "1,4,2005-01-01\n2,4,2005-01-01\n3,5,2005-01-01\n",
        2: "1,2,2005-02-01\r\n2,3,2005-02-01\r\n3,1,2005-02-01\r\n",
        3: "1,5,2005-03-01\n2,1,2005-03-01\n3,5,2005-03-01\n4,5,2005-03-01",
    }.items():
        _write_text(f"{ratings_dir}/feed-0{movie}", f"movie_{movie}.txt", f"{movie}:\n{body}")
    _write_text(f"{ratings_dir}/feed-09", "movie_9.txt", " 9:\n1,1,2005-01-01\n")
    _write_text(f"{ratings_dir}/feed-09", "empty.txt", "")
    # Made-up junk bytes that are not UTF-8, in an otherwise valid file.
    with open(f"{ratings_dir}/feed-09/movie_8.txt", "wb") as handle:
        handle.write(b"8:\n\xff\xfe,1,d\n")
    _write_text(titles_dir, "titles.txt", "1,2000,One, the first\n2,NULL,Two\n3,1999,Three\r\n4,2000\n\n")
    return ratings_dir, titles_dir


def test_job_from_files_to_one_report_file(spark, scratch):
    ratings_dir, titles_dir = _stage_job_inputs(scratch)
    out, rejects = f"{scratch}/out", f"{scratch}/rejects"
    run_dissent_report_job(spark, ratings_dir, titles_dir, out, 3, 2, 2, rejects)
    # Top movies: 3 (mean 4.0) and 1 (mean 4.33 but needs 3 ratings: it has 3) -> 1, 3.
    got = sorted(r.line for r in read_lines(spark, out).collect())
    assert got == ["1,Three,1999,2005-03-01", "2,One, the first,2000,2005-01-01"]
    rejected = SnapshotTable(spark, f"{rejects}/rejected_files", "file_path string, reason string")
    reasons = {os.path.basename(r.file_path): r.reason for r in rejected.read().collect()}
    assert reasons == {"movie_9.txt": "bad_movie_id", "empty.txt": "no_colon", "movie_8.txt": "no_ratings"}
    with pytest.raises(OutputExistsError):
        run_dissent_report_job(spark, ratings_dir, titles_dir, out, 3, 2, 2)


def _stop_at_move(monkeypatch, number: int) -> None:
    """Make the publishing of a report stop before its move of this number, as a lost process would."""
    moves = []

    def rename(*paths) -> None:
        moves.append(paths)
        if len(moves) == number:
            raise ConnectionError("stopped")
        storage.rename(*paths)

    monkeypatch.setattr(sink, "rename", rename)


@pytest.mark.parametrize("moves_done", [0, 1])
def test_job_replaces_partial_output_of_a_stopped_run(spark, scratch, monkeypatch, moves_done):
    ratings_dir, titles_dir = _stage_job_inputs(scratch)
    out = f"{scratch}/out"

    def run(resume: bool) -> None:
        run_dissent_report_job(spark, ratings_dir, titles_dir, out, 3, 2, 2, resume=resume)

    with monkeypatch.context() as patched:
        _stop_at_move(patched, moves_done + 1)
        with pytest.raises(ConnectionError):
            run(resume=False)
    assert os.path.exists(f"{out}/{IN_PROGRESS_MARKER}")
    with pytest.raises(OutputExistsError):
        run(resume=False)
    run(resume=True)
    got = sorted(r.line for r in read_lines(spark, out).collect())
    assert got == ["1,Three,1999,2005-03-01", "2,One, the first,2000,2005-01-01"]
    assert os.path.exists(f"{out}/_SUCCESS") and not os.path.exists(f"{out}/{IN_PROGRESS_MARKER}")
    with pytest.raises(OutputExistsError):  # it is finished now
        run(resume=True)


def test_resuming_never_replaces_unmarked_output(spark, scratch):
    lines = spark.createDataFrame([(1, "1,A,2000,d")], "customer_id bigint, line string")
    _write_text(f"{scratch}/out", "part-00000.txt", "someone else's\n")
    with pytest.raises(OutputExistsError):
        write_report_lines(spark, lines, f"{scratch}/out", resume=True)


def test_job_command_line(spark, scratch):
    from cinerank.plans.job import main

    ratings_dir, titles_dir = _stage_job_inputs(scratch)
    out = f"{scratch}/nested/reports/out"
    main(["--ratings", ratings_dir, "--titles", titles_dir, "--output", out, "-r", "3", "-m", "2", "-u", "2"])
    assert sorted(r.line for r in read_lines(spark, out).collect()) == [
        "1,Three,1999,2005-03-01",
        "2,One, the first,2000,2005-01-01",
    ]
    assert os.path.isdir(f"{out}._rejects/rejected_files")


def test_tables_read_empty_commits(spark, scratch):
    snapshot = SnapshotTable(spark, f"{scratch}/snapshot", "a int, b string")
    snapshot.commit(spark.createDataFrame([(1, "x")], "a int, b string"))
    snapshot.commit(spark.createDataFrame([], "a int, b string"))
    assert snapshot.read().collect() == [] and snapshot.read().columns == ["a", "b"]
    table = AppendTable(spark, f"{scratch}/append", "a int, b string")
    table.append(spark.createDataFrame([], "a int, b string"))
    assert table.read().collect() == []
    table.append(spark.createDataFrame([(2, "y")], "a int, b string"))
    assert [tuple(r) for r in table.read().collect()] == [(2, "y")]


def test_report_sink_refuses_a_plain_file_at_the_output_path(spark, scratch):
    _write_text(scratch, "taken", "not a report\n")
    lines = spark.createDataFrame([(1, "1,A,2000,d")], "customer_id bigint, line string")
    with pytest.raises(OutputExistsError):
        write_report_lines(spark, lines, f"{scratch}/taken")
    with open(f"{scratch}/taken", encoding="utf-8") as handle:
        assert handle.read() == "not a report\n"
