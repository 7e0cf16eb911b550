"""Test that jobs leave the caller's SparkSession configuration unchanged."""

from contextlib import ExitStack

from goalmouth.operators.graphs import joining_to_edges
from goalmouth.plans.queries import load_star
from goalmouth.session import settings
from tests.compare import create_df

CONF_KEY = "spark.sql.files.openCostInBytes"


def test_overlapping_settings_contexts_restore_conf_on_last_exit(spark):
    session = spark.newSession()
    first_stack = ExitStack()
    second_stack = ExitStack()
    first_stack.enter_context(settings(session, {CONF_KEY: "1k"}))
    second_stack.enter_context(settings(session, {CONF_KEY: "1k"}))
    first_stack.close()
    assert session.conf.getAll[CONF_KEY] == "1k"
    second_stack.close()
    assert CONF_KEY not in session.conf.getAll


def test_load_star_preserves_session_conf(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    original_conf = session.conf.getAll
    load_star(session, awkward_dir).collect()
    assert session.conf.getAll == original_conf


def test_graph_iterations_use_isolated_session_conf(spark):
    original_conf = spark.conf.getAll
    with joining_to_edges(
        create_df(spark, "source long, target long", [(1, 2)])
    ) as join_edges:
        joined_df = join_edges(create_df(spark, "source long", [(1,)]))
        assert joined_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
        assert spark.conf.getAll == original_conf
