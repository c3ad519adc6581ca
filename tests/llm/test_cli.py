import pytest

from skerry.llm.cli import main
from tests.llm.corpora import make_corpus, generate_text
from tests.support import rows


def test_does_not_overwrite_existing_report(spark, tmp_path, out):
    make_corpus(spark, [(1, generate_text(1, 90)), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_rule_report", str(tmp_path), out])
    with pytest.raises(Exception, match="already exists"):
        main(["quality_rule_report", str(tmp_path), out])
    assert rows(
        spark.read.parquet(f"{out}/quality_rule_report.parquet"), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_passes_options_and_output_dir_to_operator(spark, tmp_path, out):
    make_corpus(spark, [(n, generate_text(n, 90)) for n in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["shard_manifest", str(tmp_path), out, "--shards", "2"])
    assert rows(spark.read.parquet(f"{out}/shards"), "shard") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
