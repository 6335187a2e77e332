"""Known topics that answer new messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import compose_text, word_tokens
from topicflow.operators.posts import prepare_posts
from topicflow.operators.ranking import top_k_per_group
from topicflow.operators.sequence import assign_ids
from topicflow.operators.similarity import similar_texts
from topicflow.plans.topic_files import POST_KEY, labelled_posts
from topicflow.plans.training import new_messages
from topicflow.session import fresh_path, write_output, write_table


def match_messages_to_topics(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The ``k`` known topics most similar to each new message, so that a question asked before gets a link.

    Both sides are cleaned alike and compared by title and message. Messages of equal text are looked up once. A message that
    shares no telling term with any topic has no row; written as a table.
    """
    words = word_tokens(compose_text("title", "message")).alias("words")
    topics = assign_ids(labelled_posts(spark, data_dir).select(*POST_KEY, "link", words), POST_KEY, id_col="topic")
    topics = write_table(topics, fresh_path(spark, "known_topics"))
    messages = prepare_posts(new_messages(spark, data_dir).select("msg_id", "title", "message")).select("msg_id", words)
    messages = write_table(messages.withColumn("text", F.sha2(F.array_join("words", " "), 256)), fresh_path(spark, "new_messages"))
    asked = messages.groupBy("text").agg(F.min("msg_id").alias("query"))
    messages = messages.join(asked, "text")
    asked = messages.filter("msg_id = query").select("query", "words")
    found = similar_texts(asked, topics.select("topic", "words"), k, lambda: fresh_path(spark, "similar_texts"))
    # Equal texts may differ in the last digits, as sums follow no order; rounding lets the stated order decide.
    order = [F.desc(F.round("similarity", 12)), *[F.asc(c) for c in (*POST_KEY, "topic")]]
    best = top_k_per_group(found.join(topics.drop("words"), "topic"), ["query"], order, k)
    matches = messages.select("msg_id", "query").join(best, "query")
    return write_output(matches.select("msg_id", "rank", *POST_KEY, "link", "similarity"), spark, "message_matches", out_dir)
