"""Physical plans of the marking, detection and checking jobs.

Hashing, lookups, voting, validation and repair must stay inside the JVM
(no Python evaluation), no window may run without a partition key (one task
would hold every row), and no join may pair every row with every row.
"""

import pytest

from tessera.jobs import marking, profiling, verification

PYTHON_NODES = {"BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonMapInArrow"}
PAIRING_NODES = {"CartesianProduct", "BroadcastNestedLoopJoin"}


def _nodes(plan):
    """Every node of a physical plan, looking through adaptive and query-stage wrappers."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        out.append(node)
        kids = node.children()
        stack.extend(kids.apply(i) for i in range(kids.size()))
        if hasattr(node, "plan") and name.endswith("QueryStage"):
            stack.append(node.plan())
    return out


def _check(df):
    df.collect()  # the adaptive plan is final once it has run
    nodes = _nodes(df._jdf.queryExecution().executedPlan())
    names = {n.nodeName() for n in nodes}
    assert not names & PYTHON_NODES, names & PYTHON_NODES
    assert not names & PAIRING_NODES, names & PAIRING_NODES
    for n in nodes:
        if n.nodeName() == "Window":
            assert not n.partitionSpec().isEmpty(), "window without a partition key"
    return names


JOBS = [
    marking.keyed_hash_readings,
    marking.select_cells_readings,
    marking.embed_signature,
    marking.embed_statistics,
    marking.detect_votes_readings,
    marking.decode_signature_readings,
    marking.detection_accuracy_readings,
    marking.verify_signature_readings,
    marking.lookup_group,
    verification.local_constraints,
    verification.global_constraints,
    verification.revert_local_violations,
    verification.validate_rows,
    verification.repair_table,
    profiling.null_profile,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm_and_partitioned(spark, sf001, job):
    names = _check(job(spark, sf001))
    assert any(n.startswith("WholeStageCodegen") for n in names), names


def test_global_check_joins_keys_and_hashes_not_rows(spark, sf001):
    df = verification.adaptive_global_constraints(spark, sf001)
    joins = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName().endswith("Join")]
    assert [n.children().apply(i).output().size() for n in joins for i in (0, 1)] == [2, 2]


def test_hash_scan_reads_only_the_key(spark, sf001):
    df = marking.keyed_hash_readings(spark, sf001)
    scans = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName().startswith("Scan")]
    assert scans
    for s in scans:
        assert [f.name() for f in _fields(s.requiredSchema())] == ["reading_id"]


def _fields(struct):
    return [struct.apply(i) for i in range(struct.length())]
