"""Check that the staging CSV is compressed to a fraction of its raw size."""

import gzip

from airlens.schemas import STAGING_COLUMNS
from airlens.sources.staging import append_readings_csv, scan_staged_lines
from tests.costs import measured
from tests.rows import make_staged_line, collect_rows, make_staged_df


def test_staging_csv_is_gzipped_and_readable_alongside_uncompressed_files(
    spark, work, tmp_path
):
    lines = [make_staged_line(n, n // 100, value=float(n)) for n in range(1, 5001)]
    with measured(spark) as metrics:
        append_readings_csv(make_staged_df(spark, *lines), work)
    assert 0 < metrics.written_bytes < 10 * len(lines)
    headers = {
        gzip.decompress(file.read_bytes()).decode().splitlines()[0]
        for file in tmp_path.rglob("*.csv.gz")
    }
    assert headers == {",".join(STAGING_COLUMNS)}

    append_readings_csv(
        make_staged_df(spark, make_staged_line(5001, value=5001.0)),
        work,
        compression="none",
    )
    assert any(tmp_path.rglob("*.csv"))
    assert sorted(collect_rows(scan_staged_lines(work), "line_no", "value")) == [
        (n, n) for n in range(1, 5002)
    ]
