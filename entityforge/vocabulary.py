"""Graph vocabulary: the namespace, types, predicates and searchable fields."""

# Prefix of the graph's own IRIs. Jobs that read or write dumps take it as a parameter.
NAMESPACE = "http://rdf.graph.example/ns/"

# Prefix that distinguishes real-world entity ids from type and predicate ids.
ENTITY_ID_PREFIX = "m."

TRIPLE_COLUMNS = ("subject", "predicate", "object", "kind", "lang", "datatype")

# Values of a triple's ``kind``.
LINK = "iri"
LITERAL = "lit"

ENGLISH = "en"

# Types.
BOOK = "book.book"
EDITION = "book.book_edition"
AUTHOR = "book.author"
GENRE = "media_common.literary_genre"
FILM = "film.film"

# Predicates common to all entities.
TYPE = "type.object.type"
INSTANCE = "type.type.instance"
NAME = "type.object.name"
ALIAS = "common.topic.alias"
DESCRIPTION = "common.topic.description"
REPLACED_BY = "common.topic.replaced_by"

# Book predicates.
BOOK_AUTHOR = "book.written_work.author"
BOOK_GENRE = "book.book.genre"
BOOK_EDITIONS = "book.book.editions"
FIRST_PUBLISHED = "book.written_work.date_of_first_publication"

# Edition predicates.
EDITION_OF = "book.book_edition.book"
EDITION_DATE = "book.book_edition.publication_date"
ISBN13 = "media_common.cataloged_instance.isbn13"

# Author and genre predicates.
WORKS_WRITTEN = "book.author.works_written"
INFLUENCED_BY = "influence.influence_node.influenced_by"
GENRE_PARENT = "media_common.literary_genre.parent"

# Film predicates.
RELEASE_DATE = "film.film.initial_release_date"
DIRECTED_BY = "film.film.directed_by"
ADAPTED_FROM = "film.film.adapted_from"

# Searchable fields are named after their predicates, except this one, which holds the book id.
ID_FIELD = "id"

# The fields returned with each hit, in order, and the maximum number of hits per search.
RETURNED_FIELDS = (
    BOOK_EDITIONS,
    ID_FIELD,
    BOOK_AUTHOR,
    DESCRIPTION,
    NAME,
    FIRST_PUBLISHED,
)
HIT_LIMIT = 50
