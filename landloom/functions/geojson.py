"""GeoJSON geometry text as a column, parsed and printed by built-in functions.

Every type but a collection is a list of parts, each a list of rings, each a list of positions, with
the levels left out that hold just one element. A collection is a depth-first list of its members.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landloom.functions.geometry import GEOMETRY_TYPE
from landloom.kernels.shapes import COLLECTION, KIND_NAMES, POLYGON

_KIND_NAMES_SQL = f"array({', '.join(map(repr, KIND_NAMES[1:]))})"
_GEOJSON_SCHEMA = "type string, coordinates string, geometries array<string>"


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _raw_parts_sql(shape: str) -> str:
    """The coordinates of a parsed object as parts, rings, positions and numbers."""

    def members(kind, depth):
        text = f"{shape}.coordinates"
        lists = "array<" * depth + "double" + ">" * depth
        listed = f"if({shape}.type = '{kind}', concat('[', {text}, ']'), {text})"
        return f"from_json({listed}, '{lists}')"

    lines = members("LineString", 3)
    points = members("Point", 2)
    return f"""CASE
        WHEN {shape}.type IN ('Polygon', 'MultiPolygon') THEN {members("Polygon", 4)}
        WHEN {shape}.type IN ('LineString', 'MultiLineString')
            THEN transform({lines}, line -> if(size(line) = 0, array(), array(line)))
        WHEN {shape}.type IN ('Point', 'MultiPoint')
            THEN transform({points}, at -> if(size(at) = 0, array(), array(array(at)))) END"""


def _parse_node_sql(shape: str) -> str:
    """(code, count of members, parts) of one parsed object; null if it is malformed."""
    dim = f"tinyint((code - 1) % {POLYGON})"
    numbers = "forall(ring, at -> get(at, 0) IS NOT NULL AND get(at, 1) IS NOT NULL)"
    closed = "slice(ring[0], 1, 2) = slice(element_at(ring, -1), 1, 2)"
    sound = (
        f"size(ring) >= array(1, 2, 4)[{dim}] AND {numbers} AND ({dim} < 2 OR {closed})"
    )
    rings = "transform(part, ring -> transform(ring, at -> named_struct('x', at[0], 'y', at[1])))"
    parts = f"transform(raw, part -> named_struct('dim', {dim}, 'rings', {rings}))"
    single = f"""CASE WHEN forall(raw, part -> forall(part, ring -> {sound}))
        THEN named_struct('code', code, 'count', size(raw), 'parts', {parts}) END"""
    node = f"""CASE WHEN code != {COLLECTION} THEN {_let_sql("raw", _raw_parts_sql(shape), single)}
        WHEN code = {COLLECTION} AND {shape}.geometries IS NOT NULL
        THEN named_struct('code', code, 'count', size({shape}.geometries), 'parts', array()) END"""
    return _let_sql(
        "code", f"int(array_position({_KIND_NAMES_SQL}, {shape}.type))", node
    )


def _flatten_geometries_sql(text: str) -> str:
    """A geometry and all its members, parsed, depth first. Each step opens one more level."""

    def closed(member):
        return f"named_struct('shape', from_json({member}, '{_GEOJSON_SCHEMA}'), 'is_open', false)"

    opened = f"""if(entry.is_open OR NOT entry.shape.type <=> 'GeometryCollection', array(entry),
        array_prepend(transform(entry.shape.geometries, member -> {closed("member")}),
                      named_struct('shape', entry.shape, 'is_open', true)))"""
    levels = (
        f"""if(top.shape.geometries IS NULL, 0, regexp_count({text}, 'geometries'))"""
    )
    entries = f"""aggregate(array_repeat(0, {levels}), array(top),
        (entries, level) -> flatten(transform(entries, entry -> {opened})))"""
    return _let_sql("top", closed(text), f"{entries}.shape")


def from_geojson(text: str) -> Column:
    """Decode a column of geometry objects. A third number is ignored; malformed ones are null."""
    members = "flatten(transform(node.parts, part -> array(part.dim + 1, 0)))"
    codes = f"""flatten(transform(nodes, node -> if(node.code > {POLYGON},
        concat(array(node.code, node.count), {members}), array(node.code, 0))))"""
    counts = f"nodes[0].code > {POLYGON} OR size(part.rings) > 0"
    shape = f"""CASE WHEN forall(nodes, node -> node IS NOT NULL) THEN named_struct(
        'kind', element_at({_KIND_NAMES_SQL}, nodes[0].code),
        'parts', filter(flatten(nodes.parts), part -> {counts}),
        'nesting', if(nodes[0].code = {COLLECTION}, {codes}, NULL)) END"""
    nodes = f"transform({_flatten_geometries_sql(text)}, shape -> {_parse_node_sql('shape')})"
    return expr(_let_sql("nodes", nodes, shape)).cast(GEOMETRY_TYPE)


def _json_array_sql(texts: str) -> str:
    return f"concat('[', array_join({texts}, ','), ']')"


def _json_geometry_sql(kind: str, content: str) -> str:
    member = f"if({kind} = 'GeometryCollection', 'geometries', 'coordinates')"
    return f"""concat('{{"type":"', {kind}, '","', {member}, '":', {content}, '}}')"""


def _container_sql(kind: str, members: str) -> str:
    """(kind, content) of a shape from those of its members."""
    objects = f"transform({members}, member -> {_json_geometry_sql('member.kind', 'member.content')})"
    content = _json_array_sql(
        f"if({kind} = 'GeometryCollection', {objects}, {members}.content)"
    )
    return f"named_struct('kind', {kind}, 'content', {content})"


def _nest_collection_sql(nesting: str, leaves: str) -> str:
    """Group the leaves of a collection. Read backwards, each container takes the latest results."""
    code = f"{nesting}[place]"
    count = f"{nesting}[place + 1]"
    grouped = _container_sql(
        f"element_at({_KIND_NAMES_SQL}, {code})", f"slice(state.done, 1, {count})"
    )
    others = f"slice(state.done, {count} + 1, size(state.done))"
    step = f"""if({code} <= {POLYGON},
        struct(array_prepend(state.done, {leaves}[state.left - 1]) AS done, state.left - 1 AS left),
        struct(array_prepend({others}, {grouped}) AS done, state.left AS left))"""
    start = f"struct(slice({leaves}, 1, 0) AS done, size({leaves}) AS left)"
    places = f"sequence(size({nesting}) - 2, 0, -2)"
    return f"aggregate({places}, {start}, (state, place) -> {step}).done[0]"


def as_geojson(geometry: str = "geometry") -> Column:
    """A decoded shape as text that parses to the same numbers; null if JSON cannot hold one."""
    positions = "transform(ring, at -> concat('[', at.x, ',', at.y, ']'))"
    ring = f"if(part.dim = 0, {positions}[0], {_json_array_sql(positions)})"
    content = (
        f"if(part.dim < 2 AND size(rings) > 0, rings[0], {_json_array_sql('rings')})"
    )
    content = _let_sql("rings", f"transform(part.rings, ring -> {ring})", content)
    leaf = f"named_struct('kind', {_KIND_NAMES_SQL}[part.dim], 'content', {content})"
    kind = f"{geometry}.kind"
    whole = f"""CASE
        WHEN {geometry}.nesting IS NOT NULL THEN {_nest_collection_sql(f"{geometry}.nesting", "leaves")}
        WHEN get(leaves, 0).kind = {kind} THEN leaves[0]
        ELSE {_container_sql(kind, "leaves")} END"""
    whole = _let_sql("leaves", f"transform({geometry}.parts, part -> {leaf})", whole)
    finite = "if(contains(text, 'NaN') OR contains(text, 'Infinity'), NULL, text)"
    return expr(_let_sql("text", _json_geometry_sql(kind, f"{whole}.content"), finite))
