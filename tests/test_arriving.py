"""Lines of arriving files, and rankings that may be off by a bounded amount."""

import tempfile

import numpy as np
from rillet.plans import line_jobs


def test_each_line_is_stored_once_over_two_calls(spark):
    source, job = (tempfile.mkdtemp(prefix="rillet-lines-") for _ in range(2))
    lines = []
    for call in range(3):
        if call < 2:  # the third call finds nothing new
            with open(f"{source}/{call}.txt", "w") as f:
                f.write(f"a\r\n\nb {call}\n")
            lines += ["a", "", f"b {call}"]
        got = line_jobs.arriving_lines(spark, source, 1, job)
        assert sorted(r.value for r in got.collect()) == sorted(lines)
