"""Replayed daily runs and delivered files. All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from routepulse.operators.guard import file_verdicts
from tests.feeds import  rows


def test_only_the_start_of_a_file_makes_it_an_error_page(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("date,time\n<missing>,08:00:00\n")
    (tmp_path / "page.csv").write_text("﻿ \n\n<html>\nplain text\n")
    (tmp_path / "blank.csv").write_text("\n \n")
    got = {os.path.basename(r.file_path): r.accepted for r in file_verdicts(spark, str(tmp_path)).collect()}
    assert got == {"feed.csv": True, "page.csv": False, "blank.csv": True}
