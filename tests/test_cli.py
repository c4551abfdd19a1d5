"""End-to-end CLI tests, from a CSV file to forecasts."""

import pytest

from basketcast import DataSettings
from basketcast.cli import main
from basketcast.models.bundle import Bundle
from basketcast.sources.tables import read_table
from tests.support import make_export_csv, random_line_overrides


def test_csv_to_forecasts_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "merged.csv").write_text(
        make_export_csv(random_line_overrides(400, seed=1)), encoding="utf-8-sig"
    )
    output = tmp_path / "output"
    train_command = f"train {tmp_path}/merged.csv {output} --csv --history-len 2 --slots 3 --width 8 --max-epochs 2"
    main(f"{train_command} --pause-after 1".split())
    assert not (output / "bundle").exists()
    main(f"{train_command} --resume".split())
    main(f"evaluate {output}/bundle {output}/sequences".split())
    assert "hit_rate_5" in capsys.readouterr().out
    main(f"forecast {output}/bundle {output}/orders {output}".split())
    customers = {
        row.customer_id for row in read_table(spark, f"{output}/forecasts").collect()
    }
    assert customers == {"WALK-IN", "C0", "C1", "C2", "C3"}

    main(f"fit {output} {output}/linear".split())
    main(f"score {output}/linear {output}/sequences {output}".split())
    assert (
        read_table(spark, f"{output}/predictions").count()
        == read_table(spark, f"{output}/sequences").count()
    )
    assert Bundle.load(spark, f"{output}/linear").settings == DataSettings(
        history_len=2, slots=3
    )
    main(f"score {output}/bundle {output}/sequences {output} --ranked".split())
    assert read_table(spark, f"{output}/predictions").columns[3] == "top_products"

    main(f"prepare-features {output}/sequences {output}/vocabulary {output}".split())
    main(f"index {output}/sequences {output}".split())
    main(f"fetch {output}/indexed_sequences {output}/vocabulary C1".split())
    n_samples = (
        read_table(spark, f"{output}/features").filter("customer_id = 'C1'").count()
    )
    assert len(capsys.readouterr().out.splitlines()) == n_samples > 0


@pytest.mark.usefixtures("spark")
def test_invalid_csv_exits_with_error_message(tmp_path):
    (tmp_path / "merged.csv").write_text("no,such,header\n1,2,3\n")
    with pytest.raises(SystemExit, match="required columns"):
        main(f"prepare {tmp_path}/merged.csv {tmp_path}/output --csv".split())
