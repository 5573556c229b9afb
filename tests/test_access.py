"""Staff access queries against plain Python on the sample tables."""

import hashlib
import os

from stockledger.plans import access
from stockledger.sources.tables import Tables


def test_only_changed_pins_are_rehashed(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, root)
    before, after = ({r.id: r for r in df.collect()} for df in (t.staff, t.staff_later))
    found = access.sync_pin_hash(spark, root).collect()
    assert len(found) == len(after) and any(r.recomputed for r in found)
    for r in found:
        changed = r.id in before and before[r.id].pin != r.pin
        digest = None if r.pin is None else hashlib.sha256(f"{r.id}:{r.pin}".encode()).hexdigest()
        assert (r.recomputed, r.pin_hash) == (changed, digest if changed else after[r.id].pin_hash)
