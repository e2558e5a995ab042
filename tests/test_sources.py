"""CSV landing keeps values exactly (made-up rows)."""

from featurelake.plans import jobs
from featurelake.plans.lending import as_declared
from featurelake.sources.io import read_csv
from featurelake.sources.schemas import schema_of


def test_csv_null_empty_quotes_and_spaces(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part.csv").write_text(
        'id,text,n\n'
        '1,,5\n'
        '2,"",6\n'
        '3,"a, b",\n'
        '4,"say ""hi""",7\n'
        '5, Doctor ,8\n'
        '6,34_,9\n')
    df = read_csv(spark, str(folder), schema_of("id int, text string, n bigint"))
    got = {r.id: (r.text, r.n) for r in df.collect()}
    assert got == {1: (None, 5), 2: ("", 6), 3: ("a, b", None), 4: ('say "hi"', 7),
                   5: (" Doctor ", 8), 6: ("34_", 9)}


def test_changed_exports_land_as_delivered_and_keep_their_types(spark, tmp_path):
    """Columns reordered and added, a dirty number and a value over two lines, made up here."""
    export = tmp_path / "export.csv"
    export.write_text('Region,fe_1,Customer_ID\n"north\nwest",7_,A\n,8,B\n')
    jobs.ingest_raw(spark, str(export), str(tmp_path / "bronze"), multi_line=True, as_text=True)
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    assert sorted(map(tuple, bronze.collect()), key=lambda r: r[2]) == [
        ("north\nwest", "7_", "A"), (None, "8", "B")]
    typed = as_declared(bronze, schema_of("Customer_ID string, fe_1 bigint"))
    assert typed.dtypes == [("Customer_ID", "string"), ("fe_1", "bigint"), ("Region", "string")]
    assert sorted(map(tuple, typed.collect())) == [("A", None, "north\nwest"), ("B", 8, None)]
