-- Creation, cancellation and last-dispute details per document.
SELECT fetch_id, position, created.time AS ticket_created_time_text,
       created.action AS ticket_created_action, created.name AS ticket_created_name,
       created.email AS ticket_created_email, cancelled.time AS cancelled_time_text,
       disputed.time AS last_disputed_time_text
FROM (
    SELECT d.fetch_id, d.position,
           list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.seq = 0 AND a.action IN ('SAVE', 'SUBMIT'))[-1] AS created,
           list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.action = 'CANCEL')[-1] AS cancelled,
           list_sort(list_transform(list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.action = 'DISPUTE'),
                                    lambda a: {'seq': coalesce(a.seq, 0), 'first': -a.pos, 'time': a.time}),
                     'DESC')[1] AS disputed
    FROM (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs) d
)
