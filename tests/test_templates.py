"""Tests that template mining recovers the templates used to generate synthetic log messages."""

from itertools import product

import pytest

from tests.support import NOW, noon_plus, make_facts_df, log_fact, collect_dicts
from tidemill.operators.templates import summarize_template_activity
from tidemill.plans import inputs
from tidemill.plans.services import log_template_mining

NAMES = ["ada", "bo", "cy", "di", "eli", "fay", "gus", "hal"]
PLACES = ["oslo", "lima", "rome", "baku"]
STACK_TRACE = "\n\tat step_1 line 4"

MESSAGES_BY_TEMPLATE = {
    "user <*> moved to the <*> site": [
        f"User {name} moved to the {place} site"
        for name, place in product(NAMES, PLACES)
    ],
    "user <*> was seen just once": ["user zed was seen just once"],
    "queue <*> is <*> batches behind": [
        f"queue {name} is 3 batches behind" for name in NAMES[:5]
    ],
    "queue ada is <*> batches ahead": ["queue ada is 12 batches ahead"],
    "<*> swapped for <*>": [f"{name}qx swapped for {name}zk" for name in NAMES],
    "read <*> from <*> as key=<*>": ["read /srv/a from host.invalid as key=abc"],
    "cache warmed": ["cache  warmed", "Cache\twarmed "],
    "cache emptied": ["cache emptied"],
    "lock <*> lost": [
        *("lock 7 lost" + STACK_TRACE * depth for depth in (0, 1, 500)),
        "lock 7 lost" + STACK_TRACE * 500 + "\ndisk full",
    ],
    "": [None, "", " \n"],
}

# Log counts per (service, message): (before the last hour, within the last hour).
HISTORY = {
    (None, "all well"): (1000, 100),
    (None, "disk slow"): (10, 40),
    (None, "fan stopped"): (0, 6),
    (None, "door opened"): (0, 1),
    (None, "pool exhausted"): (50, 0),
    (None, "pool exhausted" + STACK_TRACE): (0, 6),
    (None, "lease 3fa9c1 renewed"): (50, 0),
    (None, "lease faecec renewed"): (0, 6),
    (None, ""): (0, 3),
    ("busier", "all well"): (100, 1000),
    ("busier", "disk slow"): (5, 50),
    ("busier", "fan stopped"): (0, 6),
}


@pytest.fixture(scope="module")
def found(spark):
    logs = [
        log_fact(NOW, message=text)
        for texts in MESSAGES_BY_TEMPLATE.values()
        for text in texts
    ]
    logs += [
        log_fact(time, service, message=text)
        for (service, text), (baseline_count, recent_count) in HISTORY.items()
        for time in [noon_plus(days=-1)] * baseline_count + [NOW] * recent_count
    ]
    rows = collect_dicts(summarize_template_activity(make_facts_df(spark, logs), NOW))
    return {(row["service"], row["template"]): row for row in rows}


def test_variable_tokens_become_wildcards_and_rare_templates_are_preserved(found):
    counts = {
        template: row["occurrences"]
        for (service, template), row in found.items()
        if service == "web"
    }
    assert counts == {
        template: len(texts) for template, texts in MESSAGES_BY_TEMPLATE.items()
    }


def test_stack_trace_variants_account_for_last_line(found):
    row = found["web", "lock <*> lost"]
    assert (row["with_trace"], row["trace_variants"]) == (3, 2)
    assert row["common_trace"] == "at <*> line <*>"


def test_status_flags_new_templates_and_ignores_overall_traffic_growth(found):
    statuses = {key: row["status"] for key, row in found.items() if key[0] != "web"}
    assert {key: status for key, status in statuses.items() if status != "steady"} == {
        (None, "disk slow"): "surging",
        (None, "fan stopped"): "new",
        (None, "door opened"): "rare",
        ("busier", "fan stopped"): "rare",
    }


def test_small_template_set_covers_all_sample_logs(spark, data_dir):
    rows = collect_dicts(log_template_mining(spark, data_dir))
    logs_df = inputs.facts(spark, data_dir).filter("event_type = 'app_log'")
    assert sum(row["occurrences"] for row in rows) == logs_df.count()
    assert (
        len({row["template"] for row in rows})
        < logs_df.select("message").distinct().count() / 50
    )
