import pytest

from nightbook.llm.__main__ import JOBS, main
from tests.llm import corpus
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("job", JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert "--data-dir" in capsys.readouterr().out


def test_page_verdicts_uses_stored_block_list(spark, tmp_path):
    data_dir = corpus.write_data_dir(
        tmp_path,
        pages=(
            "page_id long, url string",
            [(1, "http://a.test/x/"), (2, "http://a.test/y")],
        ),
        block_list=("url string", [("https://www.a.test/x",)]),
    )
    output_path = str(tmp_path / "result")
    main(["page_verdicts", "--data-dir", data_dir, "--save", output_path])
    verdicts_df = spark.read.parquet(output_path).select("page_id", "verdict")
    assert collect_sorted_tuples(verdicts_df) == [(1, "block"), (2, "allow")]
