"""Constants of the similarity build and the recommendation query."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TextSignal:
    """How one text signal is vectorised and finalised."""

    name: str
    ngram_max: int
    min_df: int | float  # int: document count; float: fraction of all feature rows
    k: int


@dataclass(frozen=True)
class BuildConfig:
    """Thresholds, neighbour quotas and signal definitions of the offline build."""

    threshold: float = 0.1
    store_decimals: int = 3
    min_co_raters: int = 7
    rating_k: int = 150
    vote_quantile: float = 0.9
    max_directors: int = 3
    director_repeat: int = 2
    max_actors: int = 10
    overview_repeat: int = 2
    signals: tuple[TextSignal, ...] = field(default=(
        TextSignal("genres", ngram_max=2, min_df=0.01, k=150),
        TextSignal("crew", ngram_max=1, min_df=2, k=200),
        TextSignal("content", ngram_max=1, min_df=0.01, k=200),
    ))
    # Rows per block when a hot group (a common term, a heavy rater) is split
    # before its pairs are formed; each task then forms at most block_rows^2 pairs.
    block_rows: int = 2048
    # Titles are joined by their terms while the square of their number is at most
    # this; beyond it, they are scored block against block.
    direct_expansion_rows: int = 20_000_000

    def signal(self, name: str) -> TextSignal:
        for s in self.signals:
            if s.name == name:
                return s
        raise KeyError(name)


@dataclass(frozen=True)
class Weights:
    """Weights of the four stored signals in the hybrid score."""

    genres: float = 0.30
    crew: float = 0.20
    content: float = 0.40
    ratings: float = 0.10

    def as_dict(self) -> dict[str, float]:
        return {"genres": self.genres, "crew": self.crew, "content": self.content,
                "ratings": self.ratings}


DEFAULT_CONFIG = BuildConfig()
DEFAULT_WEIGHTS = Weights()
SIGNAL_NAMES = ("genres", "crew", "content", "ratings")
EDGE_TABLES = {"genres": "genres_sims", "crew": "crew_sims", "content": "content_sims",
               "ratings": "ratings_sims"}
ITEM_TABLE = "movies_metadata"
DEFAULT_LIMIT = 20
