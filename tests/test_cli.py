from questline.__main__ import job_names, main


def test_list_names_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "daily_active" in names and "full_run" in names and names == job_names()
