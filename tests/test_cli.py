"""The command-line refresh over the six-customer CSVs (made-up rows)."""

from featurelake.__main__ import main
from featurelake.plans.jobs import Layout, read_gold
from test_golden import ATTRIBUTES, _clicks_csv, _financials_csv, _ledger_csv


def test_cli_refresh_and_gold(spark, tmp_path):
    files = {"attributes": ATTRIBUTES, "financials": _financials_csv(),
             "clickstream": _clicks_csv(), "loan-daily": _ledger_csv()}
    args = ["refresh"]
    for name, text in files.items():
        folder = tmp_path / "csv" / name
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
        args += [f"--{name}", str(folder)]
    layout = Layout(str(tmp_path / "store"))
    main(args + ["--output", layout.root, "--exact"])
    assert read_gold(spark, layout.gold).count() == 6
    main(["gold", "--silver", layout.silver, "--gold", str(tmp_path / "pit"), "--exact",
          "--point-in-time"])
    pit = read_gold(spark, str(tmp_path / "pit"))
    assert pit.where("days_since_first_loan < 0").count() == 0
    assert pit.count() == 6
