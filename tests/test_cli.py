"""Test the command-line interface."""

import inspect
import json

import pytest

from tests.comparing import read_report
from tierwise.cli import JOBS, REPORTS, build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_job_accepts_fallback_directories_and_rule_overrides(odd_bank, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"scoring": {"alta_level": 0, "media_level": 0}}))
    path_args = [
        "--data",
        str(tmp_path / "absent"),
        odd_bank,
        "--output",
        str(tmp_path),
    ]
    main(
        ["run-month", *path_args, "--rules", str(rules_path), "--stop-after", "scoring"]
    )
    tiers = [
        row["segmento_prioridad"] for row in read_report(tmp_path / "resumen_segmentos")
    ]
    assert tiers == ["Alta"]
    assert not (tmp_path / "base_analitica_final").exists()


def test_report_output_path_uses_report_name(spark, odd_bank, tmp_path):
    main(["portfolio-profile", "--data", odd_bank, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "portfolio_profile")).first().customers == 204
    )


def test_missing_source_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="Source 'clientes' is missing"):
        main(["customer-dedup", "--data", str(tmp_path), "--output", str(tmp_path)])


def test_eligible_only_without_cut_day_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run-month", "--data", "in", "--output", "out", "--eligible-only"])
    assert "--cut-day" in capsys.readouterr().err


@pytest.mark.parametrize(
    "function", [*JOBS, *REPORTS], ids=lambda function: function.__name__
)
def test_every_command_exposes_required_function_parameters(function):
    options = {
        "data_dir": ["--data", "in"],
        "cut_day": ["--cut-day", "2025-01-31"],
        "model_dir": ["--model", "stored"],
        "delivery": ["--delivery", "2025-01"],
        "table": ["--table", "latest_balance"],
    }
    signature = inspect.signature(function)
    cli_args = [arg for name in signature.parameters for arg in options.get(name, [])]
    command = function.__name__.replace("_", "-")
    parsed = vars(build_parser().parse_args([command, "--output", "out", *cli_args]))
    assert ("output_dir" in signature.parameters) == (function in JOBS)
    kwargs = {name: parsed[name] for name in parsed.keys() & signature.parameters}
    signature.bind("session", **kwargs)
