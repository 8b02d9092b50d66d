"""DuckDB statements of the results of :mod:`paperloom.plans.graph`."""

from paperloom.plans.shared_sql import DISTINCT_EDGES, terms

_LINKS = f"""(
    SELECT *, count(*) OVER (PARTITION BY entity, category) AS reach, count(*) OVER (PARTITION BY doc_id) AS size
    FROM {DISTINCT_EDGES}
)"""
# Emit each edge in both directions. Nodes are keyed by [doc_id] or [entity, category].
_ARCS = f"""(
    SELECT [doc_id] AS node, [entity, category] AS neighbour, size AS degree FROM {_LINKS}
    UNION ALL SELECT [entity, category], [doc_id], reach FROM {_LINKS}
)"""

ENTITY_NODES = """
SELECT entity, category, count(DISTINCT doc_id) AS n_documents, min(created_at) AS first_seen,
    max(created_at) AS last_seen, (count(*) OVER (PARTITION BY entity))::INT AS n_categories,
    first(category) OVER (PARTITION BY entity ORDER BY n_documents DESC, category) AS main_category,
    n_documents / sum(n_documents) OVER (PARTITION BY entity) AS name_share
FROM graph_edges GROUP BY entity, category
"""

DOCUMENT_NODES = f"""
SELECT doc_id, count(*) AS n_entities, count(DISTINCT category)::INT AS n_categories,
    count(*) FILTER (reach = 1) AS n_private,
    first(entity ORDER BY reach, entity, category) FILTER (reach > 1) AS key_entity,
    first(category ORDER BY reach, entity, category) FILTER (reach > 1) AS key_category,
    min(reach) FILTER (reach > 1) AS key_reach
FROM {_LINKS} GROUP BY doc_id
"""

PROJECT_GRAPH = """
SELECT DISTINCT unnest(['Person', 'Family', 'BELONGS_TO']) AS element, unnest([c_name, NULL, c_name]) AS person_name,
    c_nationkey AS family_key
FROM customer WHERE c_name IS NOT NULL AND c_nationkey IS NOT NULL
"""

ENTITY_COOCCURRENCE = f"""
SELECT a.entity AS entity_a, a.category AS category_a, b.entity AS entity_b, b.category AS category_b,
    count(*) AS n_shared, count(*) * (SELECT count(DISTINCT doc_id) FROM graph_edges) / (a.reach * b.reach) AS lift
FROM {_LINKS} a JOIN {_LINKS} b ON a.doc_id = b.doc_id AND (a.entity, a.category) < (b.entity, b.category)
GROUP BY a.entity, a.category, a.reach, b.entity, b.category, b.reach HAVING n_shared >= 3
"""

RELATED_DOCUMENTS = f"""
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS similarity
FROM {_LINKS} a JOIN {_LINKS} b ON a.entity = b.entity AND a.category = b.category AND a.doc_id < b.doc_id
GROUP BY doc_a, doc_b, a.size, b.size HAVING n_shared >= 4 AND similarity >= 0.5
"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE
arcs AS MATERIALIZED (FROM {_ARCS}),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT [doc_id], doc_id FROM graph_edges
    UNION ALL
    SELECT neighbour, min(changed.label)
    FROM labels changed JOIN arcs ON arcs.node = changed.node LEFT JOIN recurring.labels held ON held.node = neighbour
    WHERE held.label IS NULL OR changed.label < held.label GROUP BY neighbour
)
SELECT node[1] AS doc_id, label AS component_id,
    count(*) FILTER (len(node) = 1) OVER (PARTITION BY label) AS n_documents,
    count(*) FILTER (len(node) = 2) OVER (PARTITION BY label) AS n_entities
FROM labels QUALIFY len(node) = 1
"""

ENTITY_PAGERANK = f"""
WITH RECURSIVE
arcs AS MATERIALIZED (FROM {_ARCS}),
ranks AS (
    SELECT node, count(*) OVER () AS n, 1 / n AS pagerank, 0 AS iteration FROM arcs GROUP BY node
    UNION ALL
    SELECT neighbour, n, 0.15 / n + 0.85 * sum(pagerank / degree), iteration + 1
    FROM ranks JOIN arcs USING (node) WHERE iteration < 20 GROUP BY neighbour, n, iteration
)
SELECT DISTINCT node[1] AS entity, node[2] AS category, degree AS n_documents, pagerank
FROM ranks JOIN arcs USING (node) WHERE iteration = 20 AND len(node) = 2
"""

ENTITY_HOPS = f"""
WITH RECURSIVE
arcs AS MATERIALIZED (FROM {_ARCS}),
reached(node, distance, lookup_id) USING KEY (node) AS (
    SELECT [entity, category], 0, min(lookup_id)
    FROM graph_edges JOIN lookups ON kind = 'entity' AND wanted = entity GROUP BY entity, category
    UNION ALL
    SELECT neighbour, min(frontier.distance) + 1, min(frontier.lookup_id)
    FROM reached frontier JOIN arcs ON arcs.node = frontier.node
    ANTI JOIN recurring.reached seen ON seen.node = neighbour
    GROUP BY neighbour
)
SELECT DISTINCT entity, category, distance // 2 AS hops, lookup_id
FROM graph_edges LEFT JOIN reached ON node = [entity, category]
"""

# DuckDB's edit distance is byte-based, so it only prefilters candidate pairs for a character-level comparison.
ENTITY_ALIASES = f"""
WITH RECURSIVE
nodes AS MATERIALIZED (
    SELECT entity, category, array_to_string({terms("entity")}, ' ') AS form,
        row_number() OVER (ORDER BY count(DISTINCT doc_id) DESC, entity, category) AS node
    FROM graph_edges GROUP BY entity, category
),
aliases AS MATERIALIZED (
    SELECT unnest([a.node, b.node]) AS node, unnest([b.node, a.node]) AS other
    FROM nodes a JOIN (SELECT *, unnest([length(form), length(form) + 1]) AS longer FROM nodes) b
        ON a.category = b.category AND length(a.form) = longer
    WHERE a.form <> '' AND CASE
        WHEN a.form = b.form THEN true
        WHEN length(b.form) < 8 OR levenshtein(a.form, b.form) > 4 THEN false
        ELSE list_bool_or([
            a.form[:i] = b.form[:i] AND ends_with(b.form, a.form[i + 2:]) FOR i IN range(length(a.form))
        ]) END
),
chains(node, member) AS (
    SELECT node, node FROM nodes UNION SELECT chains.node, other FROM chains JOIN aliases ON aliases.node = member
),
grouped AS (SELECT entity, category, min(member) AS best FROM nodes JOIN chains USING (node) GROUP BY ALL),
sizes AS (
    SELECT best, count(DISTINCT entity) AS n_aliases, count(DISTINCT doc_id) AS n_documents
    FROM grouped JOIN graph_edges USING (entity, category) GROUP BY best
)
SELECT g.entity, g.category, nodes.entity AS preferred, n_aliases, n_documents
FROM grouped g JOIN sizes USING (best) JOIN nodes ON node = best
"""
