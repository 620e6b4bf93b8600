"""The manifest of a folder."""

from __future__ import annotations

import datetime as dt
import os

from tidecast.sources.landing import file_manifest


def test_every_visible_file_with_size_and_time(spark, tmp_path):
    for name, text in {"a.csv": "xy\n", "deep/er/b c%41+.csv": "ä", "deep/empty.csv": "", "_hidden/c.csv": "c", "deep/.d": "d"}.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, ns=(0, 1_700_000_000_123_456_000))
    for prefix in ("", "file:", "file://"):
        rows = file_manifest(spark, f"{prefix}{tmp_path}").collect()
        assert {r.path.split("/deep/")[-1].split("/")[-1]: r.length for r in rows} == {"a.csv": 3, "b c%41+.csv": 2, "empty.csv": 0}
        assert {r.modified.replace(tzinfo=None) for r in rows} == {dt.datetime.fromtimestamp(1_700_000_000) + dt.timedelta(microseconds=123_456)}
    assert file_manifest(spark, str(tmp_path / "deep" / "er")).count() == 1


def test_folder_without_files(spark, tmp_path):
    assert file_manifest(spark, str(tmp_path)).count() == 0
