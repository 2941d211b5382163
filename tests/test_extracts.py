"""Loading text extracts; the names in them are made up to be hard to read back."""

import pytest

from mixlens.sources.tables import load_extracts

NAMES = ['O"Neal, "Jr"', "two\nlines", "carriage\r\nreturn", "  outer  and doubled  ", "", None, "back\\slash\\", 'ends with "',
         "José", "'quoted'", "#comment", "NaN", "null"]
TYPES = {"id": "bigint", "name": "string", "score": "double"}


def write(path, header, rows):
    def field(value):
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else repr(value)

    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(",".join(row) + "\n" for row in [header, *[map(field, r) for r in rows]]).encode())


def test_extracts_are_read_by_name_and_keep_their_text(spark, tmp_path):
    first = [(i, i, name, 0.1 + i) for i, name in enumerate(NAMES)]
    write(tmp_path / "season=2015-16/season_type=Regular Season/a.csv", ["", "id", "name", "score"], first)
    write(tmp_path / "season=2011-12/season_type=Playoffs/a.csv", ["score", "other", "name", "id"], [(None, "x", "late", 99)])
    rows = load_extracts(spark, str(tmp_path), TYPES, ("season", "season_type"))
    assert rows.columns == ["season", "season_type", "id", "name", "score"]
    got = {r.id: tuple(r) for r in rows.collect()}
    assert got.pop(99) == ("2011-12", "Playoffs", 99, "late", None)
    assert got == {i: ("2015-16", "Regular Season", i, name, score) for _, i, name, score in first}


def test_every_absent_column_is_named(spark, tmp_path):
    write(tmp_path / "season=1/a.csv", ["", "name"], [(0, "x")])
    write(tmp_path / "season=2/a.csv", ["id", "name", "score"], [(0, "x", 1.0)])
    with pytest.raises(ValueError, match="season=1: id, score$"):
        load_extracts(spark, str(tmp_path), TYPES, ("season",))


def test_a_folder_without_extracts_gives_no_rows(spark, tmp_path):
    assert load_extracts(spark, str(tmp_path), TYPES, ("season",)).collect() == []
