"""Infer install attribution for devices without an attribution ID and evaluate the results."""

from dataclasses import replace

from playtally.models.attribution import LinkageInputs, load_link_model, save_link_model
from playtally.models.time_linkage import LinkModel, Timeline
from playtally.operators.installs import timed_installs
from playtally.plans.inputs import GameData
from playtally.sources.store import TableStore

LINKS_TABLE = "inferred_links"
QUALITY_TABLE = "held_out_quality"
PROBABILITIES_TABLE = "campaign_chances"
RECOVERED_TABLE = "recovered_devices"


def _prepare_inputs_and_model(
    data: GameData, state: str, train: bool
) -> tuple[LinkageInputs, Timeline, LinkModel]:
    """Return the linkage inputs, timeline and model from ``state/model``, refitted if ``train``."""
    model_location = f"{state}/model"
    inputs = LinkageInputs.split(
        data.flat, timed_installs(data.install_records, data.period)
    )
    timeline = inputs.timeline()
    if train:
        save_link_model(data.spark, model_location, timeline.fit(inputs.known_gaps))
    return inputs, timeline, load_link_model(data.spark, model_location)


def infer_attribution(
    data: GameData, state: str, train: bool = True, min_score: float | None = None
) -> TableStore:
    """Overwrite ``LINKS_TABLE`` and ``QUALITY_TABLE`` under ``state``.

    The links are predictions and contain IDs, so they are neither merged with known matches nor
    published. They come from the model saved in ``state/model``, which is refitted unless
    ``train`` is false. A ``min_score`` above the model's threshold trades recall for precision.
    """
    inputs, timeline, model = _prepare_inputs_and_model(data, state, train)
    if min_score is not None:
        model = replace(model, min_score=min_score)

    store = TableStore(data.spark, state)
    store.write({LINKS_TABLE: inputs.attributed(timeline.links(model))})
    store.write({QUALITY_TABLE: inputs.quality(store.read(LINKS_TABLE))})
    store.commit(min_score=model.min_score, install_period=data.period.label)
    return store


def recover_campaigns(data: GameData, state: str, train: bool = True) -> TableStore:
    """Overwrite ``PROBABILITIES_TABLE`` and ``RECOVERED_TABLE`` under ``state``.

    Devices without an ID are allocated to campaigns probabilistically, even when too many install
    at once for ``infer_attribution`` to link any of them. Both jobs use the same saved model.
    """
    inputs, timeline, model = _prepare_inputs_and_model(data, state, train)
    store = TableStore(data.spark, state)
    store.write({PROBABILITIES_TABLE: inputs.campaign_chances(timeline, model)})
    store.write(
        {
            RECOVERED_TABLE: inputs.campaign_totals(
                store.read(PROBABILITIES_TABLE), model.reach
            )
        }
    )
    store.commit(install_period=data.period.label)
    return store
