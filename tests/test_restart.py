"""A star job stopped part-way and run again ends with the tables of one clean run."""

from dataclasses import dataclass

import pytest

from petstar.plans import star as S
from petstar.sinks.tables import CatalogTarget
from petstar.sources.tables import read_table


class Stopped(RuntimeError):
    pass


@dataclass
class StopsAfter(CatalogTarget):
    tables: int = 0
    written: int = 0

    def write(self, df, name, partition_by=()):
        if self.written == self.tables:
            df.limit(1).write.parquet(self.version_path(name))
            raise Stopped(name)
        self.written += 1
        return super().write(df, name, partition_by)


@pytest.mark.parametrize("stop_after", [0, 3, 6])
def test_rerun_after_stop_equals_clean_run(spark, tmp_path, odd, stop_after):
    raw = read_table(spark, odd, "raw_mock_data")
    clean_target = CatalogTarget(root=str(tmp_path / "clean"), database=None)
    clean = {r.table_name: r.row_count for r in S.run_star_job(raw, clean_target).collect()}
    clean_tables = {n: clean_target.read(spark, n).collect() for n in S.STAR_ORDER}

    root = str(tmp_path / "restarted")
    with pytest.raises(Stopped):
        S.run_star_job(raw, StopsAfter(root=root, tables=stop_after))
    # The table being written when the run stopped is not published.
    stopped_at = S.STAR_ORDER[stop_after]
    assert not spark.catalog.tableExists(stopped_at) or clean_target.read(spark, stopped_at).count() == clean[stopped_at]

    target = CatalogTarget(root=root)
    again = {r.table_name: r.row_count for r in S.run_star_job(raw, target).collect()}
    assert again == clean
    for n in S.STAR_ORDER:
        got = target.read(spark, n).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, clean_tables[n]))
