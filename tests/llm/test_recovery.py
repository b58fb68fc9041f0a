"""Results stay the same when tasks are lost part of the way through and run again."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tallyfall.llm import near_duplicates, texts, token_shards
from tallyfall.llm.queries import END_OF_DOCUMENT, TOKENIZER_NAME
from tallyfall.llm.token_shards import TokenShards
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path):
    """Make a generator fail after its first item in each task's first attempt. Gives a folder that lists the losses."""

    def arm(module, name):
        generate = getattr(module, name)
        losses = tmp_path / module.__name__
        losses.mkdir()

        def failing(*arguments):
            task = TaskContext.get()
            for item in generate(*arguments):
                yield item
                if task.attemptNumber() == 0:
                    (losses / str(task.taskAttemptId())).touch()
                    raise OSError("a loss that is made up for the test")

        monkeypatch.setattr(module, name, failing)
        return losses

    return arm


def test_a_task_lost_between_two_shards_leaves_none_twice(
    spark, tokenizer_folder, output, lose_first_attempts
):
    docs = make_documents_from_texts(
        spark, [generate_text(number, 40) for number in range(60)]
    )

    def written(path):
        shards = TokenShards.write(
            docs, path, f"{tokenizer_folder}/{TOKENIZER_NAME}", END_OF_DOCUMENT, 500
        )
        return collect_sorted_by_id(shards.documents())

    expected = written(f"{output}/calm")
    losses = lose_first_attempts(token_shards, "_filled_to")
    assert written(f"{output}/troubled") == expected and any(losses.iterdir())


@pytest.mark.usefixtures("tokenizer_folder")
def test_the_pipeline_gives_the_same_tokens_when_every_task_over_texts_is_lost_once(
    spark, small_sample, lose_first_attempts
):
    expected = corpus_pipeline.run(spark, small_sample).collect()
    losses = [
        lose_first_attempts(module, "text_slices")
        for module in (texts, near_duplicates, token_shards)
    ]
    assert_same_rows(corpus_pipeline.run(spark, small_sample), expected)
    assert expected and all(any(folder.iterdir()) for folder in losses)
