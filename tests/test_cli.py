"""The command line prints any report of a table folder."""

from adlens.__main__ import available, main


def test_lists_reports(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "channel_roas" in names and "corrected_monthly_trend" in names
    assert names == available()


def test_prints_a_report(spark, sf0001, capsys):
    main(["channel_roas", sf0001, "--rows", "5"])
    out = capsys.readouterr().out
    assert "total_spend" in out and "roas" in out
