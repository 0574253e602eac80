import pytest

from tillwise.llm.__main__ import main


def test_cli_saves_query_result_and_refuses_to_overwrite(spark, small_shop, tmp_path):
    args = [small_shop, "document_licenses", "--save", f"{tmp_path}/licenses"]
    main(args)
    assert spark.read.parquet(args[-1]).filter("labels != ''").count() > 0
    with pytest.raises(Exception, match="already exists"):
        main(args)
