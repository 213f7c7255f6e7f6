import inspect

from kerbline.cli import discover_jobs, main
from kerbline.llm import queries


def test_discovered_jobs_require_only_input_dir(spark, small_tables, capsys):
    jobs_by_name = discover_jobs(queries)
    assert len(jobs_by_name) == 10
    assert all(
        inspect.signature(job).bind(spark, small_tables)
        for job in jobs_by_name.values()
    )
    main(["page_texts", small_tables, "--show", "1"], jobs_by_name)
    assert "n_chars" in capsys.readouterr().out
