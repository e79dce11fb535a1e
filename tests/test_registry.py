"""Check that registry state computed in parallel matches a sequential replay of the event log."""

from collections import defaultdict

import pytest

from tests import made_up
from tests.helpers import create_df, collect_sorted_rows
from zonecast.errors import MissingInputError
from zonecast.operators import registry
from zonecast.periods import Period
from zonecast.plans.registries import registry_champion_history, registry_state
from zonecast.sources import saved_registries
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.tables import REGISTRY_EVENTS, REGISTRY_FILES
from zonecast.sources.workspace import Workspace

JANUARY = Period.month("2025-01")


def replay_events_sequentially(events):
    """Replay deduplicated events in order and return final statuses, champion transitions and refused promotion IDs."""
    statuses = defaultdict(dict)
    champions = {}
    transitions = []
    refused_ids = []
    for event in sorted(
        {event.event_id: event for event in events}.values(),
        key=lambda e: (e.event_at, e.event_id),
    ):
        entries = statuses[event.registry_id]
        if event.event_type == "register":
            entries[event.model_version] = event.status
        elif event.event_type == "promote" and event.model_version in entries:
            entries.update(
                {
                    version: "archived"
                    for version, status in entries.items()
                    if status == "champion"
                }
            )
            entries[event.model_version] = "champion"
        elif event.event_type == "promote":
            refused_ids.append((event.event_id,))
        champion = next(
            (version for version, status in entries.items() if status == "champion"),
            None,
        )
        if champion and champion != champions.get(event.registry_id):
            transitions.append((event.registry_id, event.event_id, champion))
        champions[event.registry_id] = champion
    final_state = [
        (registry_id, entry_no, version, status)
        for registry_id, entries in statuses.items()
        for entry_no, (version, status) in enumerate(entries.items(), start=1)
    ]
    return sorted(final_state), sorted(transitions), sorted(refused_ids)


@pytest.mark.parametrize("seed", [1, 2])
def test_state_matches_sequential_replay_of_random_events(spark, spread_out, seed):
    events = create_df(
        spark, REGISTRY_EVENTS, made_up.registry_events(seed, count=1500)
    )
    final_state, transitions, refused_ids = replay_events_sequentially(events.collect())
    assert (
        collect_sorted_rows(
            registry.current_entries(events),
            "registry_id",
            "entry_no",
            "model_version",
            "status",
        )
        == final_state
    )
    assert (
        collect_sorted_rows(
            registry.champion_history(events),
            "registry_id",
            "start_event_id",
            "model_version",
        )
        == transitions
    )
    assert (
        collect_sorted_rows(registry.refused_promotions(events), "event_id")
        == refused_ids
    )


def test_registry_state_writes_full_entries_and_refused_promotions(
    spark, awkward_dir, tmp_path
):
    first, second = (
        collect_sorted_rows(registry_state(spark, awkward_dir, tmp_path))
        for _ in range(2)
    )
    workspace = Workspace(spark, tmp_path)
    assert first == second
    metadata_columns = {
        "features",
        "validation_metrics",
        "training_period",
        "artifact_path",
    }
    assert metadata_columns < set(workspace.read("registry_entries").columns)
    assert workspace.read("refused_promotions").count() > 0


def test_malformed_json_is_marked_unreadable(spark):
    # Synthetic payloads that are invalid JSON but accepted by lenient parsers.
    payloads = [
        '{"v": {},}',
        '{"v": {"validation_metrics": {"MAE": NaN}}}',
        '{"v": {} /* note */}',
        '{"v": {"x": 01}}',
    ]
    summary_df = saved_registries.serving_models(
        create_df(spark, REGISTRY_FILES, enumerate(payloads))
    )
    assert collect_sorted_rows(summary_df, "readable", "versions") == [
        (False, 0)
    ] * len(payloads)


def test_model_registry_has_single_champion_and_supports_rollback(spark, tmp_path):
    model_registry = ModelRegistry(Workspace(spark, tmp_path))
    with pytest.raises(MissingInputError, match="names no champion"):
        model_registry.champion()

    model_registry.register(
        "old", None, JANUARY, {"MAE": 4.0}, registry.CHAMPION, "first"
    )
    model_registry.register(
        "new", None, JANUARY, {"MAE": 3.0}, registry.CHAMPION, "better"
    )
    model_registry.note_review("new", "still fine")
    with pytest.raises(MissingInputError, match="not registered"):
        model_registry.promote("unknown", "typo")
    assert collect_sorted_rows(model_registry.entries(), "model_version", "status") == [
        ("new", "champion"),
        ("old", "archived"),
    ]

    assert model_registry.reinstate_rival_of("new").model_version == "old"
    lineage = collect_sorted_rows(
        model_registry.write_lineage(), "entry_no", "status", "val_mae"
    )
    assert lineage == [(1, "champion", 4.0), (2, "archived", 3.0)]
    history = collect_sorted_rows(
        registry_champion_history(spark, tmp_path),
        "start_event_id",
        "model_version",
        "served_before",
    )
    assert [row[1:] for row in history] == [
        ("old", False),
        ("new", False),
        ("old", True),
    ]
    with pytest.raises(MissingInputError, match="no stored model"):
        model_registry.load_champion()
