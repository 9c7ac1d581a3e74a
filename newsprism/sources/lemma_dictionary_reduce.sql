-- One lemma per form: the smallest, and the number of distinct lemmas.
SELECT form, min(lemma) AS lemma, count(DISTINCT lemma) AS n_lemmas
FROM lemma_forms
GROUP BY form
