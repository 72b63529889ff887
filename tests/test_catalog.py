"""Catalogs given as JSON."""

import json

import pytest

from forumlake.catalog import load_catalog
from forumlake.sources.xml_files import read_xml_document
from forumlake.sources.xml_lines import classify_lines, rejected_lines, typed_records


def catalog(columns=("id", "made_on", "label"), last_type="string"):
    fields = [("_Id", "integer", False), ("_Date", "timestamp", False), ("_Label", last_type, True)]
    schema = {"type": "struct", "fields": [{"name": n, "type": t, "nullable": null, "metadata": []} for n, t, null in fields]}
    return json.dumps({"Flags": {"schema": schema, "column_renames": list(columns), "file_name": "flags"}})


def test_a_new_table_needs_only_a_catalog(spark, scratch_dir):
    spec = load_catalog(catalog())["flags"]
    assert (spec.file_name, spec.columns, spec.required_columns) == ("Flags.xml", ["id", "made_on", "label"], ["id", "made_on"])
    lines = ['<row Id="1" Date="2020-01-02T03:04:05.006" Label="a" />', '<row Id="2" Date="2020-01-02T03:04:05.006" />']
    numbered = [("Flags.xml", i, x) for i, x in enumerate([*lines, '<row Id="x" />'])]
    classified = classify_lines(spark.createDataFrame(numbered, "file_name string, line_no long, line string"), spec)
    typed = typed_records(classified, spec)
    assert typed.schema == spec.schema and [(r.id, r.label) for r in typed.orderBy("id").collect()] == [(1, "a"), (2, None)]
    assert [r.line_no for r in rejected_lines(classified).collect()] == [2]

    path = f"{scratch_dir}/Flags.xml"
    with open(path, "w") as f:
        f.write("\n".join(["<flags>", *lines, "</flags>"]))
    assert read_xml_document(spark, path, spec).orderBy("id").collect() == typed.orderBy("id").collect()


@pytest.mark.parametrize("wrong", [{"columns": ["id"]}, {"columns": ["id", "id", "label"]}, {"last_type": "binary"}])
def test_wrong_catalogs_raise(wrong):
    with pytest.raises(ValueError):
        load_catalog(catalog(**wrong))
