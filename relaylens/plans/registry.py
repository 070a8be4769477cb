"""Registry of published models, with their layers, dependencies and not-null constraints."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from relaylens.identity import flags
from relaylens.kinds import CONTACT_LIST, ENGAGEMENT_COLUMNS, PROFILE, ZAP
from relaylens.models import activity, engagement, follows, reports, staging
from relaylens.sources.flatten import BODY_FIELDS


@dataclass(frozen=True)
class Model:
    """Definition of a published model.

    ``view`` builds the model's SQL from its input relations and the settings; it is None for the flat
    table. ``reads`` lists the upstream models. A model with none reads the source directly, because the
    flat table is partitioned by ingestion date and omits old, undated and backfilled rows. In that case,
    ``body`` and ``kinds`` limit which fields and event kinds are parsed, and ``extract`` reduces the
    parsed rows to an intermediate relation shared by several models.

    An ``optional`` model is built only when selected.
    """

    name: str
    custom_schema: str
    view: Callable[..., str] | None = None
    reads: tuple[str, ...] = ()
    body: tuple[str, ...] = BODY_FIELDS
    kinds: tuple[int, ...] | None = None
    extract: Callable[..., str] | None = None
    not_null: tuple[str, ...] = ()
    optional: bool = False


# Topological order: each model comes after its dependencies.
MODELS = {
    model.name: model
    for model in (
        Model("flat_events", "shared"),
        Model(
            "dedup_events",
            "staging",
            staging.dedup_stored_events_sql,
            reads=("flat_events",),
        ),
        Model(
            "latest_profiles",
            "staging",
            lambda relation, _: staging.latest_profiles_sql(relation),
            body=("content",),
            kinds=(PROFILE,),
        ),
        Model(
            "latest_contact_lists",
            "staging",
            lambda relation, _: staging.latest_contact_lists_sql(relation),
            reads=("dedup_events",),
        ),
        Model("zap_events", "staging", staging.zap_events_sql, kinds=(ZAP,)),
        Model(
            "follows",
            "marts",
            lambda relation, _: follows.follows_sql(relation),
            reads=("latest_contact_lists",),
        ),
        Model(
            "unfollows_daily",
            "marts",
            follows.unfollows_daily_sql,
            body=("tags",),
            kinds=(CONTACT_LIST,),
        ),
        Model(
            "user_activity",
            "marts",
            activity.user_activity_sql,
            body=(),
            extract=activity.activity_extract_sql,
            not_null=("npub", "activity_date"),
        ),
        Model(
            "content_engagement",
            "marts",
            engagement.content_engagement_sql,
            kinds=tuple(ENGAGEMENT_COLUMNS),
            extract=engagement.engagement_extract_sql,
            not_null=("note_id", "published_at"),
        ),
        Model(
            "top_notes",
            "marts",
            engagement.top_notes_sql,
            kinds=tuple(ENGAGEMENT_COLUMNS),
            extract=engagement.engagement_extract_sql,
        ),
        Model(
            "network_daily",
            "marts",
            activity.network_daily_sql,
            body=(),
            extract=activity.activity_extract_sql,
        ),
        Model(
            "follower_counts",
            "staging",
            lambda relation, _: reports.follower_counts_sql(relation),
            reads=("follows",),
            optional=True,
        ),
        Model(
            "profile_frequency",
            "staging",
            lambda relation, _: flags.profile_frequency_sql(relation),
            reads=("latest_profiles",),
            optional=True,
        ),
        Model(
            "impersonator_flags",
            "marts",
            flags.impersonator_flags_sql,
            reads=("latest_profiles", "follower_counts", "profile_frequency"),
            optional=True,
        ),
    )
}


def _get_upstream_models(name: str) -> set[str]:
    return {name}.union(*map(_get_upstream_models, MODELS[name].reads))


def select_models(selection: Iterable[str] | None = None) -> list[Model]:
    """Return the selected models in build order, defaulting to all non-optional models.

    A ``+name`` selector also includes all upstream dependencies of ``name``.
    """
    if selection is None:
        return [model for model in MODELS.values() if not model.optional]
    selected_names = set()
    for selector in selection:
        name = selector.removeprefix("+")
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")
        selected_names |= (
            _get_upstream_models(name) if selector.startswith("+") else {name}
        )
    if not selected_names:
        raise ValueError("no model is selected")
    return [model for model in MODELS.values() if model.name in selected_names]
