"""DuckDB SQL implementations of the list queries, using brute-force enumeration and sorting."""

_ELEMENT_LOOKUP_EXPR = "list_transform(picks, lambda place: elements[place])"

SEQUENCES_ENUMERATE = f"""
WITH RECURSIVE lists AS (SELECT * FROM item_lists WHERE len(elements) <= 8),
first_places AS (
    SELECT list_id, min(place) AS place
    FROM lists, unnest(range(1, len(elements) + 1)) AS places(place)
    GROUP BY list_id, elements[place]
),
words AS (
    SELECT list_id, elements, []::BIGINT[] AS picks FROM lists
    UNION ALL
    SELECT list_id, elements, list_append(picks, place)
    FROM words JOIN first_places USING (list_id)
    WHERE len(picks) < len(elements)
)
SELECT list_id,
       row_number() OVER (
           PARTITION BY list_id ORDER BY len(picks), list_sort(picks), picks
       ) AS seq_no,
       {_ELEMENT_LOOKUP_EXPR} AS seq
FROM words
"""

LIST_PERMUTATIONS = f"""
WITH RECURSIVE orderings AS (
    SELECT list_id, elements, []::BIGINT[] AS picks FROM item_lists WHERE len(elements) <= 8
    UNION ALL
    SELECT list_id, elements, list_append(picks, place)
    FROM orderings, unnest(range(1, len(elements) + 1)) AS places(place)
    WHERE NOT list_contains(picks, place)
)
SELECT list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY picks) AS permutation_no,
       {_ELEMENT_LOOKUP_EXPR} AS permutation
FROM orderings
WHERE len(picks) = len(elements)
"""

LIST_MULTISETS = """
SELECT list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY i, j, k) AS combination_no,
       [elements[i], elements[j], elements[k]] AS combination
FROM item_lists,
     unnest(range(1, len(elements) + 1)) AS firsts(i),
     unnest(range(i, len(elements) + 1)) AS seconds(j),
     unnest(range(j, len(elements) + 1)) AS thirds(k)
"""

LIST_EXPANSION_SIZES = """
WITH RECURSIVE lists AS (
    SELECT list_id, len(elements)::INT AS n,
           (list_unique(elements) + (list_count(elements) < len(elements))::INT)::INT AS d
    FROM item_lists WHERE elements IS NOT NULL
),
sizes AS (
    SELECT *, 0 AS k, 1::HUGEINT AS total, 1::HUGEINT AS orderings FROM lists
    UNION ALL
    SELECT list_id, n, d, k + 1, try(total * d + 1), try(orderings * (k + 1))
    FROM sizes WHERE k < n
)
SELECT list_id, n AS element_count, d AS distinct_count,
       try_cast(total AS DECIMAL(38, 0)) AS sequence_count,
       try_cast(orderings AS DECIMAL(38, 0)) AS permutation_count,
       n > 8 AS refused
FROM sizes WHERE k = n
"""
