from __future__ import annotations

import pytest

from cupel.cli import main


def test_suggest_refine_compact_verify_workflow(spark, small_dir, tmp_path, capsys):
    main(["suggest", "orders", f"{small_dir}/bronze_orders.parquet"])
    config_path = tmp_path / "config.json"
    config_path.write_text(capsys.readouterr().out.replace(small_dir, "${data}"))
    args = [str(config_path), str(tmp_path / "work"), "--set", f"data={small_dir}"]

    main(["refine", *args])
    assert "order_id_present" in capsys.readouterr().out
    main(["compact", *args])
    assert "silver_orders/build-000001" in capsys.readouterr().out
    main(["verify", *args])
    assert "duplicate_keys" in capsys.readouterr().out


def test_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "profile_bronze_orders" in capsys.readouterr().out
    main(
        [
            "run",
            "profile_bronze_orders",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().table_name == "orders"


def test_job_writes_tables_to_work_dir(space, small_dir):
    main(["run", "stream_quality_by_day", small_dir, "--work-dir", space.root])
    assert space.table("order_quality_by_day").exists()
    with pytest.raises(SystemExit, match="takes no --work-dir"):
        main(["run", "row_hash", small_dir, "--work-dir", space.root])
