SELECT movie_id, snippet, was_cut FROM snippets
