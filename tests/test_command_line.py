"""The command line runs the three loads from a landing CSV into new tables."""

from spendflow.__main__ import main
from spendflow.session import new_database
from tests.test_golden import EDGE_CSV, HEADER


def test_command_line_load(spark, tmp_path):
    path = tmp_path / "landing.csv"
    path.write_text("\n".join([HEADER, *EDGE_CSV]) + "\n")
    db = new_database(spark, "cli")
    main(["--landing", str(path), "--raw", f"{db}.raw", "--curated", f"{db}.cur",
          "--summary", f"{db}.spec", "--clock", "2024-06-15 02:00:00"])
    assert spark.table(f"{db}.raw").count() == 12
    assert spark.table(f"{db}.cur").count() == 10
    assert spark.table(f"{db}.spec").count() == 7
