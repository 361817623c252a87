"""Tests for the CLI commands, in typical workflow order."""

from datetime import date, datetime

import pytest

from stallbook.analytics.fulfilment import overdue_orders
from stallbook.cli import parse_keyword_arguments, main, moment
from stallbook.streaming.totals import DAILY_SALES


def run_cli(command: str) -> None:
    main(command.split())


def test_query_parameters_are_parsed_to_declared_types():
    kwargs = parse_keyword_arguments(
        overdue_orders, ["today=2024-05-01", "min_finished=2"]
    )
    assert kwargs == {"today": date(2024, 5, 1), "min_finished": 2}
    with pytest.raises(ValueError, match="no parameter 'tomorrow'"):
        parse_keyword_arguments(overdue_orders, ["tomorrow=2024-05-02"])


def test_timezone_aware_timestamp_is_converted_to_utc():
    assert (
        moment("2025-01-21T03:00+03:00")
        == moment("2025-01-21")
        == datetime(2025, 1, 21)
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        run_cli("load --sources somewhere")
    assert "--warehouse" in capsys.readouterr().err
