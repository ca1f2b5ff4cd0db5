import pytest

from gradewell import cli
from tests.support import textbook
from tests.support.checks import assert_rows


def test_all_jobs_support_help_flag(capsys):
    for arguments in [["--help"], *([name, "--help"] for name in cli.find_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main(arguments)
    assert "--as-of" in capsys.readouterr().out


def test_cli_options_match_job_signature():
    options = cli.build_parser().parse_args(
        "registry_collect in --classes 01 11 --max-pages 3".split()
    )
    assert (
        options.data_dir,
        options.classes,
        options.max_pages,
        options.output_dir,
    ) == ("in", ["01", "11"], 3, None)


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            "chi_square",
            ["보유 여부", "grade"],
            lambda rows: (*textbook.chi_square(row[:2] for row in rows), False),
        ),
        (
            "anova",
            ["grade", "spend (vat.incl)"],
            lambda rows: (*textbook.anova(row[1:3] for row in rows), False),
        ),
        (
            "correlation",
            ["spend (vat.incl)", "beds"],
            lambda rows: (
                "spend (vat.incl)",
                "beds",
                *textbook.pearson_correlation(row[2:] for row in rows),
                "매우 강한",
                "양(+)",
            ),
        ),
        (
            "line_fit",
            ["spend (vat.incl)", "beds"],
            lambda rows: textbook.fit_linear_regression(row[2:] for row in rows),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_statistical_jobs_accept_arbitrary_bundle_columns(
    spark, tmp_path, job, columns, expected
):
    rows = [("YN"[n % 2], "ABC"[n % 3], n * n, n) for n in range(20)]
    spark.createDataFrame(
        rows, ["보유 여부", "grade", "spend (vat.incl)", "beds"]
    ).write.parquet(str(tmp_path / "Clients"))
    cli.main([job, str(tmp_path), "Clients", *columns, "--save", str(tmp_path)])
    assert_rows(spark.read.parquet(str(tmp_path / f"{job}.parquet")), [expected(rows)])


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("chi_square ykiho amount", "'amount' is not categorical"),
        ("anova ykiho sales_date", "'sales_date' is not numeric"),
        ("box_plot nothing amount", "'nothing' does not exist"),
        ("correlation quantity sku", "'sku' is not numeric"),
    ],
)
def test_rejects_missing_or_wrong_type_columns(
    spark, sample, capsys, arguments, message
):
    job, *columns = arguments.split()
    with pytest.raises(SystemExit, match="1"):
        cli.main([job, sample.folder, "sales_transactions", *columns])
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ("level_counts kind", [("a", 3), ("b", 1)]),
        ("box_plot kind size", [("a", 3, 1.5, 2, 2.5, 1, 3, 0)]),
    ],
)
def test_exploratory_jobs_accept_csv_input(spark, tmp_path, arguments, expected):
    (tmp_path / "sizes.csv").write_text(
        "kind,size\na,1\na,2\na,3\nb,\n,4\n", encoding="utf-8-sig"
    )
    job, *columns = arguments.split()
    cli.main([job, str(tmp_path), "sizes.csv", *columns, "--save", str(tmp_path)])
    assert_rows(spark.read.parquet(str(tmp_path / f"{job}.parquet")), expected)
