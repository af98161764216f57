from eventlake.__main__ import main


def test_list_prints_job_names(capsys):
    main(["--list"])
    printed = capsys.readouterr().out.split()
    assert "silver_full_build" in printed and printed == sorted(printed)
