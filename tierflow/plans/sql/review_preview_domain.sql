-- Every raw review row with lower-cased names; a preview is a sub-multiset of these rows.
SELECT App AS app, Translated_Review AS translated_review, Sentiment AS sentiment,
       Sentiment_Polarity AS sentiment_polarity, Sentiment_Subjectivity AS sentiment_subjectivity
FROM app_reviews
