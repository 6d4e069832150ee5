"""Reference planar geometry operations backed by the JTS library, which ships with Spark."""

from tests.support import shapes as S


class Jts:
    def __init__(self, spark):
        self._package = spark._jvm.org.locationtech.jts
        self._reader, self._writer = (
            self._package.io.WKBReader(),
            self._package.io.WKBWriter(),
        )
        self._fills = {}

    def read(self, shape: dict | bytes):
        return self._reader.read(shape if isinstance(shape, bytes) else S.to_wkb(shape))

    def shape(self, geometry) -> dict:
        return S.from_wkb(bytes(self._writer.write(geometry)))

    def is_valid(self, shape: dict | None) -> bool:
        return S.is_finite(shape) and self.read(shape).isValid()

    def union(self, geometries):
        empty_polygon = self.read(S.from_wkt("POLYGON EMPTY"))
        return self._package.operation.union.UnaryUnionOp(
            [empty_polygon, *geometries]
        ).union()

    def faces(self, lines: list) -> list:
        """Polygonize the lines and return the bounded faces."""
        polygonizer = self._package.operation.polygonize.Polygonizer()
        polygonizer.add(
            self.read({"type": "MultiLineString", "coordinates": lines}).union()
        )
        return list(polygonizer.getPolygons())

    def fill(self, shape: dict | None):
        """Return the even-odd fill of a shape, or an empty geometry if the shape is unusable."""
        polygons = S.polygons(shape) if S.is_usable(shape) else []
        multipolygon = {"type": "MultiPolygon", "coordinates": polygons}
        wkb = S.to_wkb(multipolygon)
        if wkb not in self._fills:
            self._fills[wkb] = (
                self.read(wkb)
                if self.is_valid(multipolygon)
                else self._rebuilt(multipolygon)
            )
        return self._fills[wkb]

    def difference_area(self, left, right) -> float:
        """Return the area of the symmetric difference of two geometries."""
        overlay = self._package.operation.overlayng
        operation = overlay.OverlayNG.SYMDIFFERENCE
        return overlay.OverlayNGRobust.overlay(left, right, operation).getArea()

    def inscribed_centre(self, geometry, tolerance: float) -> list:
        circle = self._package.algorithm.construct.MaximumInscribedCircle
        return self.shape(circle(geometry, tolerance).getCenter())["coordinates"]

    def _rebuilt(self, shape: dict):
        def is_inside(face):
            return S.covers(shape, *self.shape(face.getInteriorPoint())["coordinates"])

        return self.union(filter(is_inside, self.faces(S.rings(shape))))
