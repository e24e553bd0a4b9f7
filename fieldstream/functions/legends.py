"""Product legends, which bin index values into labelled, coloured classes."""

import json
from dataclasses import dataclass
from itertools import pairwise


@dataclass(frozen=True)
class Legend:
    """Bins defined by their upper edges. Each is half-open, [lower, upper), and the first is as wide as the second.

    `colours` are `#rrggbb` strings and are only needed for rendering.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    colours: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or not all(
            lower < upper for lower, upper in pairwise(self.edges)
        ):
            raise ValueError("a legend needs two or more edges in ascending order")
        if len(self.labels) != len(self.edges) or len(self.colours) not in (
            0,
            len(self.edges),
        ):
            raise ValueError(
                "a legend needs one label, and one colour if any, for each edge"
            )

    @property
    def lower_edges(self) -> tuple[float, ...]:
        return (self.edges[0] - (self.edges[1] - self.edges[0]), *self.edges[:-1])

    def to_json(self) -> str:
        classes = zip(self.labels, self.lower_edges, self.edges, self.colours)
        return json.dumps(
            [
                dict(zip(("label", "lower_edge", "upper_edge", "colour"), values))
                for values in classes
            ]
        )


VEGETATION = Legend(
    edges=(0.25, 0.5, 0.75, 1.0),
    labels=("bare", "weak", "fair", "strong"),
    colours=("#a6611a", "#e6d96a", "#78c679", "#006837"),
)
MOISTURE = Legend(
    edges=(0.25, 0.5, 0.75, 1.0),
    labels=("dry", "drying", "moist", "wet"),
    colours=("#ffffcc", "#a1dab4", "#41b6c4", "#225ea8"),
)
LOW_TO_HIGH = Legend(
    edges=(0.2, 0.4, 0.6, 0.8, 1.0),
    labels=("very low", "low", "medium", "high", "very high"),
    colours=("#440154", "#3b528b", "#21918c", "#5ec962", "#fde725"),
)

# Products not listed here fall back to LOW_TO_HIGH.
PRODUCT_LEGENDS = {"ndvi": VEGETATION, "savi": VEGETATION, "ndwi": MOISTURE}
