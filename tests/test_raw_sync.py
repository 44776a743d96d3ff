"""Syncing the raw zone with a source that changes, breaks off and fails."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import tempfile

from triplake.plans.raw_zone import published_files


def serve(web, name, text):
    with open(f"{web.folder}/{name}", "wb") as out:
        out.write(gzip.compress(text.encode(), mtime=0))


def test_published_files_of_several_services_and_years(spark):
    files = {tuple(r) for r in published_files(spark, ["yellow", "green"], [2020, 2021], "https://host/{service}/").collect()}
    assert len(files) == 48
    assert ("green/2021/03/green_tripdata_2021_03.csv.gz", "https://host/green/green_tripdata_2021-03.csv.gz") in files
