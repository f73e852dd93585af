"""DuckDB SQL reference queries for :mod:`nestweave.plans.similarity`.

Scores are computed for all pairs by iterating the SimRank recurrence directly.
"""

from nestweave.plans.citations_sql import CITATION_RECORDS, CITATIONS, WEIGHTS

_ITERATED_SCORES = """
iterations (decay, round_no, a, b, score, change) AS (
    SELECT unnest({decays}::DOUBLE[]), 0, id, id, 1::DOUBLE, 1::DOUBLE FROM papers
    UNION ALL (
        WITH old AS (
            FROM iterations WHERE round_no < 1000
            QUALIFY max(change) OVER (PARTITION BY decay) >= 0.0001
        ),
        half AS (
            SELECT decay, round_no, dst AS a, b, sum(score * weight) AS score
            FROM old JOIN weights ON src = old.a GROUP BY ALL
        ),
        new AS (
            SELECT decay, round_no, a, dst AS b, decay * sum(score * weight) AS score
            FROM half JOIN weights ON src = half.b WHERE a <> dst GROUP BY 1, 2, 3, 4
            UNION ALL
            SELECT decay, round_no, a, b, score FROM old WHERE a = b
        )
        SELECT decay, new.round_no + 1, a, b, new.score, abs(new.score - coalesce(old.score, 0))
        FROM new LEFT JOIN old USING (decay, a, b)
    )
),
scores AS (
    SELECT decay, a, b, score FROM iterations
    QUALIFY round_no = max(round_no) OVER (PARTITION BY decay)
),
ranked AS (
    SELECT decay, a AS paper,
           row_number() OVER (
               PARTITION BY decay, a ORDER BY round(score + 1e-14, 9) DESC, b
           )::INT AS place,
           b AS similar_paper, score
    FROM scores WHERE a <> b
)"""

_SCORES = _ITERATED_SCORES.format(decays=[0.9])
_MOST_CITED = "SELECT dst FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT"

SIMRANK_ALL_PAIRS = (
    f"WITH RECURSIVE {CITATIONS}, {_SCORES} SELECT a, b, score FROM scores"
)

SIMRANK_CONVERGENCE = f"""
WITH RECURSIVE {CITATIONS}, {_SCORES}
SELECT round_no, if(max(change) < 1e-12, 0, max(change)) AS max_change, count(*) AS pairs
FROM iterations WHERE round_no > 0 GROUP BY round_no
"""

SIMRANK_EARLY_STOP_ERROR = f"""
WITH RECURSIVE {CITATIONS}, {_SCORES},
early AS (FROM iterations WHERE round_no <= 5 QUALIFY round_no = max(round_no) OVER ())
SELECT coalesce(max(abs(scores.score - coalesce(early.score, 0))), 0) AS max_change
FROM scores LEFT JOIN early USING (a, b)
"""

SIMILAR_PAPERS = f"""
WITH RECURSIVE {CITATION_RECORDS}, edges AS (SELECT DISTINCT src, dst FROM mentions),
{WEIGHTS}, {_SCORES},
candidates AS (
    SELECT id AS paper, coalesce(score, 0) AS score
    FROM papers LEFT JOIN scores ON a = 2982615777 AND b = id
    WHERE id <> 2982615777
)
SELECT row_number() OVER (ORDER BY round(score + 1e-14, 9) DESC, paper)::INT AS place, paper, score
FROM candidates QUALIFY place <= 5
"""

SIMILAR_PAPERS_FOR_ALL = f"""
WITH RECURSIVE {CITATIONS}, {_SCORES}
SELECT paper, place, similar_paper, score FROM ranked WHERE place <= 5
"""

SIMRANK_DECAY_SWEEP = f"""
WITH RECURSIVE {CITATIONS}, {_ITERATED_SCORES.format(decays=[0.7, 0.8, 0.9])}
SELECT decay, paper, place, similar_paper, score FROM ranked
WHERE place <= 5 AND paper IN ({_MOST_CITED} 20)
"""

CITING_CLOSURE = f"""
WITH RECURSIVE {CITATIONS},
reached (paper, hops) USING KEY (paper) AS (
    SELECT dst, 0 FROM ({_MOST_CITED} 1)
    UNION ALL
    SELECT DISTINCT src, hops + 1 FROM reached JOIN edges ON dst = paper
    WHERE src NOT IN (SELECT paper FROM recurring.reached)
)
SELECT paper, hops FROM reached
"""
