"""End-to-end CLI tests, from loading source files to running a report."""

import re
from pathlib import Path

import pytest

from orderloom.cli import EXIT_REJECTED, SOURCE_OPTIONS, main
from orderloom.plans.flat import denormalize_orders
from orderloom.registry import discover_jobs
from orderloom.sources.layout import PRODUCTS
from orderloom.storage.warehouse import ParquetWarehouse
from tests import small_shop
from tests.support import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


def make_file_options(folder, sources) -> list[str]:
    paths = small_shop.write_source_files(folder, sources)
    return [f"--{option}={paths[source]}" for option, source in SOURCE_OPTIONS.items()]


def test_load_query_and_report(tmp_path, folder, capsys):
    file_options = make_file_options(tmp_path / "files", small_shop.sources())
    data_dir = str(tmp_path / "data")
    assert main(["load", folder.path, *file_options]) == 0
    assert "fact_order: 5 inserted" in capsys.readouterr().out
    assert_same_rows(
        denormalize_orders(ParquetWarehouse(folder)), small_shop.denormalized_orders()
    )

    main(["sql", folder.path, "SELECT sum(payment_value) FROM fact_order"])
    assert "185.00" in capsys.readouterr().out

    main(["land", data_dir, *file_options])
    main(["snapshot", folder.path, data_dir])
    main(
        [
            "run",
            "approx_extract_overlap",
            data_dir,
            "--output",
            (folder / "overlap").path,
        ]
    )
    assert ("order", 5, 5, 5, 0) in to_tuples((folder / "overlap").read())


def test_rejected_extract_loads_partially_and_completes_on_retry(
    tmp_path, folder, capsys
):
    file_options = make_file_options(
        tmp_path / "files", small_shop.sources() | {PRODUCTS: []}
    )
    assert (
        main(["load", folder.path, *file_options, "--mode", "strict"]) == EXIT_REJECTED
    )
    assert "'check_foreign_keys': 4" in capsys.readouterr().out

    main(["load", folder.path, *file_options, "--load-id", "monday"])
    products_path = small_shop.write_source_files(
        tmp_path / "late", small_shop.sources()
    )[PRODUCTS]
    main(["retry", folder.path, "monday", "--products", products_path])
    assert re.findall(r"fact_order: (\d) inserted", capsys.readouterr().out) == [
        "1",
        "4",
    ]


def test_bucketed_warehouse_preserves_rows_and_bucket_count_in_new_catalog(
    spark, tmp_path, folder, capsys
):
    file_options = make_file_options(tmp_path / "files", small_shop.sources())
    main(
        [
            "load",
            folder.path,
            *file_options,
            "--database",
            "shop_today",
            "--buckets",
            "3",
        ]
    )
    main(
        [
            "load",
            folder.path,
            *file_options,
            "--database",
            "shop_tomorrow",
            "--buckets",
            "5",
        ]
    )
    assert re.findall(r"fact_order: (\d) inserted", capsys.readouterr().out) == [
        "5",
        "0",
    ]
    assert (
        "INTO 3 BUCKETS"
        in spark.sql("SHOW CREATE TABLE shop_tomorrow.fact_order").first()[0]
    )


def test_querying_missing_warehouse_raises(folder):
    with pytest.raises(FileNotFoundError):
        main(["sql", folder.path, "SELECT count(*) FROM fact_order"])


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    assert all(
        re.fullmatch(r"\w+ +[A-Z].+\.", line)
        for line in capsys.readouterr().out.splitlines()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
