"""Jobs that load citation files into a graph store and persist similarity scores alongside it.

A graph store contains ``vertices(id)``, ``edges(src, dst)`` and a ``quarantine`` for invalid lines.
"""

from pyspark.sql import DataFrame, SparkSession

from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    citation_graph,
    drop_incomplete_edges,
    transition_weights,
    vertices_from_edges,
)
from nestweave.operators.ranking import require_positive
from nestweave.operators.similarity import closest_papers, most_similar
from nestweave.operators.simrank import DECAY, MAX_ITERATIONS, TOLERANCE, simrank
from nestweave.operators.simrank_approximate import refresh_state, extract_scores, solve
from nestweave.operators.walks import wanting
from nestweave.sources import scratch
from nestweave.sources.citations import read_citations
from nestweave.sources.lines import (
    Delivery,
    find_new_rejects,
    require_valid,
    clear_valid_line_text,
)
from nestweave.sources.store import Store


def find_new_graph_rows(
    store: Store, vertices: DataFrame, edges: DataFrame
) -> dict[str, DataFrame]:
    """Return the ``vertices`` and ``edges`` not yet in the store, keyed by table name.

    Both inputs must be deduplicated. Appending the results in a single commit leaves no dangling
    edges and makes replays idempotent.
    """
    return {
        "vertices": store.missing("vertices", vertices, "id"),
        "edges": store.missing("edges", edges, *ENDPOINT_COLUMNS),
    }


def load_links(store: Store, raw_edges: DataFrame) -> Store:
    """Merge ``(src, dst)`` rows. If one endpoint is null, the other still becomes a vertex."""
    edges = drop_incomplete_edges(raw_edges).distinct()
    return store.commit(
        append=find_new_graph_rows(store, vertices_from_edges(raw_edges), edges)
    )


def load_citations(
    spark: SparkSession, source: str | Delivery, location: str, strict: bool = False
) -> Store:
    """Merge the JSON Lines files from ``source`` into the graph stored in ``location``.

    Invalid lines are quarantined with their raw text, or fail the job if ``strict`` is set.
    """
    parsed = clear_valid_line_text(read_citations(spark, source))
    with scratch.temporary(parsed, "citations") as records:
        if strict:
            require_valid(records)
        store = Store.open(spark, location)
        new_rows = find_new_graph_rows(store, *citation_graph(records.where("valid")))
        rejected = find_new_rejects(records, source, store)
        return store.commit(append={**new_rows, "quarantine": rejected})


def similar_papers(
    spark: SparkSession,
    source: str | Delivery,
    paper: int,
    k: int = 5,
    location: str | None = None,
    error: float | None = None,
    decay: float = DECAY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Load citation files and rank the ``k`` papers most similar to ``paper`` in the stored graph.

    If ``location`` is given, the graph and scoring checkpoints are persisted there so that an
    interrupted job can resume. See ``most_similar`` for the remaining parameters.
    """
    require_positive("k", k)
    location = location or scratch.new_folder(spark, "graph")
    store = load_citations(spark, source, location)
    return most_similar(
        store.read("edges"),
        paper,
        k,
        error,
        _simrank_checkpoint_path(store),
        decay,
        tolerance,
        max_iterations,
    )


def store_closest_papers(store: Store, edges: DataFrame, k: int = 5) -> Store:
    """Write the top ``k`` similar papers for each paper to ``closest_papers``."""
    with scratch.scope(store.spark):
        result = simrank(edges, progress=_simrank_checkpoint_path(store))
        return store.commit({"closest_papers": closest_papers(result.contenders(k), k)})


def refresh_scores(store: Store, error: float, decay: float = DECAY) -> Store:
    """Refresh the ``scores`` table to within ``error`` of exact SimRank on the stored edges.

    The refresh resumes incrementally from ``score_state``, starting at papers with new incoming
    citations. The previous scores remain readable until the new ones are committed.
    """
    edges = store.read("edges")
    last_run = store.notes.get("scored")
    with scratch.scope(store.spark):
        if last_run and last_run["decay"] == decay:
            previous_snapshot = Store.open(
                store.spark, store.location, last_run["version"]
            )
            new_edges = store.added_since(previous_snapshot, "edges")
            state = refresh_state(
                store.read("score_state"), edges, new_edges.select("dst"), error, decay
            )
        else:
            state = solve(wanting(transition_weights(edges)), error, decay)
        state = scratch.materialize(state, "state")
        tables = {"score_state": state, "scores": extract_scores(state, error, decay)}
        return store.commit(
            tables, notes={"scored": {"version": store.version, "decay": decay}}
        )


def _simrank_checkpoint_path(store: Store) -> str:
    return f"{store.location}/simrank"
