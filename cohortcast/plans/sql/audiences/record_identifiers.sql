-- The identifiers of every member of both file kinds, as sent and as far as they are usable.
SELECT *, usable_email(email) AS good_email, usable_maid(maid) AS good_maid
FROM (SELECT 'subscription' AS source, event_revision AS source_id, email, maid FROM subscription_members
      UNION ALL SELECT 'dataset', dataset_id, email, maid FROM dataset_members)
